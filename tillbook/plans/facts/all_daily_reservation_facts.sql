-- The reservation facts of every UTC day.
SELECT * EXCLUDE (kind, grain) RENAME (offer_id AS deal_reservation_id)
FROM ${fact_backfill}
WHERE kind = 'reservation' AND grain = 'day'
