-- The daily facts of all dates whose deal expired before the end of 2019-09-23.
SELECT f.*, expire_at
FROM ${all_daily_deal_facts} f
JOIN ${deal_expiries} USING (deal_id)
WHERE expire_at < 1569283199
