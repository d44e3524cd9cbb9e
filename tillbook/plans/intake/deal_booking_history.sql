-- Each booking row and each change but the deletes, with the next change of the same id.
WITH counting AS (
    SELECT DISTINCT * FROM deal_booking_changes
    WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
), versions AS (
    SELECT * FROM deal_bookings
    UNION ALL BY NAME
    SELECT * FROM counting WHERE op <> 'delete'
), followed AS (
    SELECT *, (
        SELECT min(change_id) FROM counting c
        WHERE c.id = v.id AND (v.change_id IS NULL OR c.change_id > v.change_id)
    ) AS to_change_id
    FROM versions v
)
SELECT v.id, v.business_id, v.place_id, v.deal_id, v.user_id, v.status, v.created_at,
       v.change_id AS from_change_id, v.changed_at AS from_ms,
       to_change_id, n.changed_at AS to_ms, n.op AS ended_by, to_change_id IS NULL AS is_current
FROM followed v LEFT JOIN counting n ON n.change_id = to_change_id
