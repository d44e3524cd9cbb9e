-- Each booking with each change that completes it within seven days.
SELECT DISTINCT id, b.business_id, b.created_at, c.change_id, c.changed_at,
       c.changed_at - b.created_at AS delay_ms
FROM deal_bookings b
JOIN deal_booking_changes c USING (id)
WHERE b.business_id IS NOT NULL AND c.op = 'update' AND c.status = 'completed'
  AND c.changed_at BETWEEN b.created_at AND b.created_at + 604800000
