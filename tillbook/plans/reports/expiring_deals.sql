-- Bookings through 2019-09-23 of the deals that are live then and expired seven days later.
SELECT business_id, deal_id, expire_at,
       count(id) AS booked,
       count(*) FILTER (status = 'completed') AS used,
       count(*) FILTER (status IN ('pending', 'accepted')) AS open_bookings,
       count(DISTINCT user_id) FILTER (status IN ('pending', 'accepted')) AS open_users
FROM deal_bookings
JOIN ${deal_expiries} USING (deal_id)
WHERE expire_at >= 1569283199 AND expire_at < 1569887999
  AND business_id IS NOT NULL AND created_at <= 1569283199000
GROUP BY ALL
