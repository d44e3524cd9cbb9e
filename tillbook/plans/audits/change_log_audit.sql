-- The entries of the change log by their effect on the deal bookings.
SELECT effect, count(DISTINCT change_id) AS changes, count(*) AS deliveries
FROM (
    SELECT change_id,
           CASE
               WHEN id IS NULL THEN 'null_id'
               WHEN is_known IS NOT TRUE THEN 'unknown_op'
               WHEN change_id < max(change_id) FILTER (is_known) OVER (PARTITION BY id)
                   THEN 'superseded'
               WHEN op = 'delete' THEN CASE WHEN is_stored THEN 'deletes' ELSE 'deletes_nothing' END
               ELSE CASE WHEN is_stored THEN 'updates' ELSE 'inserts' END
           END AS effect
    FROM (
        SELECT *,
               op IN ('insert', 'update', 'delete') AS is_known,
               id IN (SELECT id FROM deal_bookings) AS is_stored
        FROM deal_booking_changes
    )
)
GROUP BY effect
