-- The deal bookings after each id's last valid change.
WITH winners AS (
    SELECT *
    FROM deal_booking_changes
    WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT id, business_id, place_id, deal_id, user_id, status, created_at
FROM deal_bookings b
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.id = b.id)
UNION ALL
SELECT id, business_id, place_id, deal_id, user_id, status, created_at
FROM winners
WHERE op <> 'delete'
