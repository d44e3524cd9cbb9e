-- The deal facts of every UTC day.
SELECT business_id, place_id, province_id, offer_id AS deal_id,
       booked, used, user_booked, user_used, created_at
FROM ${fact_backfill}
WHERE kind = 'deal' AND grain = 'day'
