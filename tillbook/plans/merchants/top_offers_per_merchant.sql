-- Each merchant's three most used offers of each kind and month.
WITH offers AS (
    SELECT kind, business_id, month_start, offer_id,
           sum(booked)::BIGINT AS booked, sum(used)::BIGINT AS used
    FROM ${dated_bookings}
    WHERE business_id IS NOT NULL AND offer_id IS NOT NULL AND created_ms IS NOT NULL
    GROUP BY ALL
)
SELECT kind, business_id, month_start,
       row_number() OVER (
           PARTITION BY kind, business_id, month_start ORDER BY used DESC, booked DESC, offer_id
       )::INT AS offer_rank,
       offer_id,
       CASE kind
           WHEN 'deal' THEN (SELECT min(title) FROM deals WHERE id = offer_id)
           ELSE (SELECT min(title) FROM reservation_offers WHERE id = offer_id)
       END AS title,
       booked, used
FROM offers
QUALIFY offer_rank <= 3
