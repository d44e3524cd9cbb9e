-- The deal bookings made in a later second than their deal's earliest expiry.
SELECT b.*, expire_at, floor(created_at / 1000)::BIGINT - expire_at AS seconds_late
FROM deal_bookings b
JOIN ${deal_expiries} USING (deal_id)
WHERE seconds_late > 0
