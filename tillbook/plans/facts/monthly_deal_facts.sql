-- The deal facts of September 2019, UTC.
SELECT * FROM ${all_monthly_deal_facts} WHERE created_at = 1569887999
