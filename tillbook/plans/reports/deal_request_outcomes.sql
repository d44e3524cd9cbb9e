-- What each call for the daily deal report sees, and whether it or an earlier call saw an
-- expired deal.
WITH calls AS (
    SELECT DISTINCT request_id, business_id, requested_at,
           CASE
               WHEN business_id IS NOT NULL
               THEN epoch(epoch_ms(requested_at * 1000)::DATE)::BIGINT + 86399
           END AS created_at
    FROM report_requests
    WHERE report = 'daily_deal'
),
countable AS (
    SELECT b.*, expire_at
    FROM deal_bookings b
    LEFT JOIN ${deal_expiries} USING (deal_id)
    WHERE deal_id IS NOT NULL AND place_id IN (SELECT place_id FROM ${listed_places})
),
seen AS (
    SELECT c.request_id, c.business_id, c.requested_at, c.created_at,
           count(b.id) AS booked,
           count(*) FILTER (b.status = 'completed') AS used,
           count(DISTINCT b.deal_id) AS deal_count,
           min(b.expire_at) AS expire_at
    FROM calls c
    LEFT JOIN countable b
        ON b.business_id = c.business_id
        AND epoch_ms(b.created_at)::DATE = epoch_ms(c.requested_at * 1000)::DATE
        AND b.created_at <= c.requested_at * 1000
    GROUP BY ALL
)
SELECT request_id, business_id, requested_at, created_at,
       CASE
           WHEN created_at IS NULL THEN 'invalid'
           WHEN min(expire_at) OVER (PARTITION BY business_id ORDER BY requested_at) < created_at
               THEN 'blocked'
           ELSE 'ok'
       END AS outcome,
       CASE WHEN created_at IS NOT NULL THEN booked END AS booked,
       CASE WHEN created_at IS NOT NULL THEN used END AS used,
       CASE WHEN created_at IS NOT NULL THEN deal_count END AS deal_count
FROM seen
