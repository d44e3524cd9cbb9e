-- For each merchant, the first day on which it has both a fact of a deal and that deal expired.
SELECT business_id,
       min(greatest(created_at, floor((expire_at + 1) / 86400)::BIGINT * 86400 + 86399))
           AS blocked_from
FROM ${all_daily_deal_facts}
JOIN deals ON deals.id = deal_id
WHERE expire_at < epoch(DATE '10000-01-01')
GROUP BY business_id
