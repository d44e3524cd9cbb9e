-- The monthly deal facts of the bookings and the part of the change log known after 2019-09-23.
WITH counting AS (
    SELECT * FROM deal_booking_changes
    WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
), winners AS (
    SELECT * FROM counting
    WHERE change_id <= (SELECT max(change_id) FROM counting WHERE changed_at < 1569283200000)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
), known AS (
    SELECT * FROM deal_bookings ANTI JOIN winners USING (id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE op <> 'delete'
)
SELECT business_id, place_id, province_id, deal_id,
       count(id) AS booked,
       count(*) FILTER (status = 'completed') AS used,
       count(DISTINCT user_id) AS user_booked,
       count(DISTINCT coalesce(user_id::VARCHAR, 'guest'))
           FILTER (status = 'completed') AS user_used,
       month_end AS created_at
FROM (SELECT *, epoch(last_day(epoch_ms(created_at)))::BIGINT + 86399 AS month_end FROM known) b
JOIN ${listed_places} USING (place_id)
WHERE business_id IS NOT NULL AND deal_id IS NOT NULL
  AND b.created_at < 1569283200000 AND b.created_at <= month_end * 1000
GROUP BY business_id, place_id, province_id, deal_id, month_end
