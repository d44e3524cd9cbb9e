-- The bounds of every local date with a booking, in three zones.
WITH dates AS (
    SELECT zone_name,
           timezone(zone_name, timezone('UTC', epoch_ms(created_ms)))::DATE AS local_date,
           count(*) AS bookings
    FROM (
        SELECT created_ms, unnest(['UTC', 'Asia/Ho_Chi_Minh', 'America/New_York']) AS zone_name
        FROM ${dated_bookings}
        WHERE created_ms IS NOT NULL
    )
    GROUP BY ALL
),
bounds AS (
    SELECT *,
           epoch(timezone(zone_name, local_date + TIME '00:00:00'))::BIGINT AS day_from,
           epoch(timezone(zone_name, local_date + TIME '23:59:59'))::BIGINT AS day_end,
           date_trunc('month', local_date)::DATE + TIME '00:00:00' AS month_opens,
           last_day(local_date) + TIME '23:59:59' AS month_closes
    FROM dates
)
SELECT zone_name, local_date,
       local_date::VARCHAR || ' 00:00:00' AS day_from_text,
       local_date::VARCHAR || ' 23:59:59' AS day_end_text,
       day_from, day_end, day_from * 1000 AS day_from_ms, day_end * 1000 AS day_end_ms,
       epoch(timezone(zone_name, month_opens))::BIGINT AS month_from,
       epoch(timezone(zone_name, month_closes))::BIGINT AS month_end,
       bookings
FROM bounds
