-- The deal facts of 2019-09-23, UTC.
SELECT * FROM ${all_daily_deal_facts} WHERE created_at = 1569283199
