-- Runs of three or more bookings of one deal by one user, at most half an hour apart.
WITH spaced AS (
    SELECT *,
           created_at - lag(created_at) OVER (
               PARTITION BY business_id, deal_id, user_id ORDER BY created_at
           ) AS gap_ms
    FROM (SELECT DISTINCT * FROM deal_bookings)
    WHERE business_id IS NOT NULL AND deal_id IS NOT NULL
      AND user_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap_ms > 1800000) OVER (
               PARTITION BY business_id, deal_id, user_id ORDER BY created_at
           ) AS run
    FROM spaced
)
SELECT business_id, deal_id, user_id,
       min(created_at) AS first_ms,
       max(created_at) AS last_ms,
       count(*) AS bookings,
       count(*) FILTER (status = 'completed') AS used,
       count(DISTINCT place_id) AS place_count
FROM numbered
GROUP BY business_id, deal_id, user_id, run
HAVING bookings >= 3
