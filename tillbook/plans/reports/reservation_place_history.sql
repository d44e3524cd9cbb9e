-- The named facts of all months for each reservation offer and place with one in September 2019.
SELECT * EXCLUDE (kind, grain) RENAME (offer_id AS deal_reservation_id)
FROM ${named_facts}
WHERE kind = 'reservation' AND grain = 'month'
QUALIFY bool_or(created_at = 1569887999) OVER (PARTITION BY business_id, place_id, offer_id)
