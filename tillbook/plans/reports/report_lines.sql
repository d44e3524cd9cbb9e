-- The four reports for 2019-09-23 and its month, with one line for each element of places.
SELECT CASE grain WHEN 'day' THEN 'daily_' ELSE 'monthly_' END || kind AS report,
       business_id, created_at, offer_id,
       (row_number() OVER (
           PARTITION BY kind, grain, business_id, offer_id
           ORDER BY place_id, province_name NULLS FIRST, deal_title NULLS FIRST,
                    place_name NULLS FIRST, business_name NULLS FIRST
       ) - 1)::INT AS place_index,
       * EXCLUDE (kind, grain, business_id, created_at, offer_id, province_id)
FROM ${named_facts}
WHERE created_at = CASE grain WHEN 'day' THEN 1569283199 ELSE 1569887999 END
  AND NOT (
      kind = 'deal' AND grain = 'day'
      AND business_id IN (SELECT business_id FROM ${expiry_gate} WHERE blocked)
  )
