-- The values of each time column that fall outside the years 2000 to 2099.
SELECT table_name, column_name,
       CASE
           WHEN value BETWEEN 946684800 AND 4102444799 THEN 'in_seconds'
           WHEN value // 1000 BETWEEN 946684800 AND 4102444799 THEN 'in_milliseconds'
           ELSE 'implausible'
       END AS problem,
       count(*) AS row_count, min(value) AS lowest, max(value) AS highest
FROM (
    SELECT 'deal_bookings', 'created_at', created_at, 1000 FROM deal_bookings
    UNION ALL
    SELECT 'reservation_bookings', 'created_at', created_at, 1 FROM reservation_bookings
    UNION ALL
    SELECT 'deals', 'expire_at', expire_at, 1 FROM deals
    UNION ALL
    SELECT 'deal_booking_changes', 'created_at', created_at, 1000 FROM deal_booking_changes
    UNION ALL
    SELECT 'deal_booking_changes', 'changed_at', changed_at, 1000 FROM deal_booking_changes
    UNION ALL
    SELECT 'report_requests', 'requested_at', requested_at, 1 FROM report_requests
) times (table_name, column_name, value, ticks_per_second)
WHERE value // ticks_per_second NOT BETWEEN 946684800 AND 4102444799
GROUP BY ALL
