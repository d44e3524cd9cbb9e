-- The daily slices with bookings that came after the day's last request, or without a request.
WITH last_calls AS (
    SELECT report, business_id, epoch_ms(requested_at * 1000)::DATE AS booking_day,
           max(requested_at) AS last_requested_at
    FROM report_requests
    GROUP BY ALL
)
SELECT kind, business_id, booking_day,
       CASE WHEN last_requested_at IS NULL THEN 'missing' ELSE 'stale' END AS state,
       last_requested_at,
       count(*) AS bookings,
       count(*) FILTER ((created_ms > last_requested_at * 1000) IS NOT FALSE) AS unseen
FROM (SELECT *, 'daily_' || kind AS report FROM ${dated_bookings})
LEFT JOIN last_calls USING (report, business_id, booking_day)
WHERE business_id IS NOT NULL AND created_ms <= day_end * 1000
GROUP BY kind, business_id, booking_day, last_requested_at
HAVING unseen > 0
