-- Reservations by the customer's latest used deal at the merchant in the 30 days before.
SELECT business_id, deal_id,
       count(*) AS reservations,
       count(*) FILTER (status = 'completed') AS completed,
       count(DISTINCT user_id) AS users,
       avg(gap_ms) / 3600000 AS mean_gap_hours
FROM (
    SELECT business_id, user_id, d.deal_id, r.status, r.created_at * 1000 - d.created_at AS gap_ms
    FROM (SELECT *, row_number() OVER () AS reservation FROM reservation_bookings) r
    JOIN deal_bookings d USING (business_id, user_id)
    WHERE d.status = 'completed' AND d.deal_id IS NOT NULL AND gap_ms BETWEEN 1 AND 2592000000
    QUALIFY row_number() OVER (PARTITION BY reservation ORDER BY gap_ms, d.deal_id) = 1
)
GROUP BY ALL
