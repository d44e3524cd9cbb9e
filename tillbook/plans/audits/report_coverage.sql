-- Dated bookings by kind, day and the first rule that keeps them out of their day's report.
WITH screened AS (
    SELECT *,
           CASE
               WHEN business_id IS NULL OR place_id IS NULL OR offer_id IS NULL THEN 'null_key'
               WHEN created_ms > day_end * 1000 THEN 'last_second'
               WHEN place_id NOT IN (SELECT place_id FROM ${listed_places}) THEN 'no_province'
           END AS dropped
    FROM ${dated_bookings}
    WHERE created_ms IS NOT NULL
),
judged AS (
    SELECT s.*,
           min(e.expire_at) OVER (PARTITION BY kind, business_id ORDER BY day_end) AS first_expiry
    FROM screened s
    LEFT JOIN ${deal_expiries} e
        ON e.deal_id = CASE WHEN kind = 'deal' AND dropped IS NULL THEN offer_id END
)
SELECT kind, booking_day, outcome, count(*) AS bookings
FROM (
    SELECT kind, booking_day,
           CASE
               WHEN dropped IS NOT NULL THEN dropped
               WHEN first_expiry < day_end THEN 'gated'
               WHEN (business_id IN (SELECT id FROM businesses)) IS NOT TRUE THEN 'unknown_business'
               WHEN kind = 'deal' AND offer_id IN (SELECT id FROM deals) THEN 'reported'
               WHEN kind = 'reservation' AND offer_id IN (SELECT id FROM reservation_offers)
                   THEN 'reported'
               ELSE 'unknown_offer'
           END AS outcome
    FROM judged
)
GROUP BY ALL
