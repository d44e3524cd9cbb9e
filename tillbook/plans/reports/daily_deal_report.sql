-- The deal entries of 2019-09-23, without merchants that have an expired deal in a fact so far.
SELECT * EXCLUDE (grain)
FROM ${deal_entries}
WHERE grain = 'day' AND created_at = 1569283199
  AND business_id NOT IN (
      SELECT business_id FROM ${expired_deal_facts} WHERE created_at <= 1569283199
  )
