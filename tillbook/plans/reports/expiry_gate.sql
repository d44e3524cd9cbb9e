-- Each merchant's deals in the daily facts through 2019-09-23, and the expired ones among them.
SELECT business_id,
       count(DISTINCT deal_id) AS deal_count,
       count(DISTINCT d.id) AS expired_deals,
       min(d.expire_at) AS first_expire_at,
       count(d.id) > 0 AS blocked,
       count(DISTINCT d.id) = count(DISTINCT deal_id) AS all_expired
FROM ${all_daily_deal_facts} f
LEFT JOIN deals d ON d.id = f.deal_id AND d.expire_at < 1569283199
WHERE f.created_at <= 1569283199
GROUP BY business_id
