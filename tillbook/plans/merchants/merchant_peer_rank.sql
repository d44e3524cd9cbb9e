-- Each merchant's used deals of a month among those of all merchants in the province.
SELECT *,
       count(*) OVER market AS peers,
       rank() OVER (market ORDER BY used DESC) AS peer_rank,
       used / nullif(sum(used) OVER market, 0) AS used_share,
       median(used::DOUBLE) OVER market AS median_used
FROM (
    SELECT created_at, province_id, business_id, sum(used)::BIGINT AS used
    FROM ${all_monthly_deal_facts}
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY created_at, province_id)
