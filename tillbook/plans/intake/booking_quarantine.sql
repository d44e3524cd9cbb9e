-- The bookings that enter no daily fact, each with the first reason that applies.
SELECT *
FROM (
    SELECT kind, id, reservation_code, business_id, place_id, offer_id, user_id, status, created_at,
           CASE
               WHEN created_at IS NULL THEN 'null_time'
               WHEN business_id IS NULL OR place_id IS NULL OR offer_id IS NULL THEN 'null_key'
               WHEN created_ms > day_end * 1000 THEN 'last_second'
               WHEN (place_id IN (SELECT id FROM places)) IS NOT TRUE THEN 'unknown_place'
               WHEN place_id NOT IN (SELECT place_id FROM ${listed_places}) THEN 'no_province'
           END AS reason
    FROM ${dated_bookings}
)
WHERE reason IS NOT NULL
