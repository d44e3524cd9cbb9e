-- The deal entries of September 2019.
SELECT * EXCLUDE (grain) FROM ${deal_entries} WHERE grain = 'month' AND created_at = 1569887999
