-- Each offer and place's month beside the calendar month before.
WITH months AS (
    SELECT kind, business_id, place_id, offer_id, month_start,
           sum(booked)::BIGINT AS booked, sum(used)::BIGINT AS used
    FROM ${dated_bookings}
    WHERE business_id IS NOT NULL AND place_id IS NOT NULL
      AND offer_id IS NOT NULL AND created_ms IS NOT NULL
    GROUP BY ALL
),
previous AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months
)
SELECT kind, business_id, place_id, offer_id, month_start,
       coalesce(m.booked, 0) AS booked,
       coalesce(m.used, 0) AS used,
       coalesce(p.booked, 0) AS previous_booked,
       coalesce(p.used, 0) AS previous_used,
       (coalesce(m.booked, 0) - p.booked) / nullif(p.booked, 0) AS booked_growth
FROM months m
FULL JOIN previous p USING (kind, business_id, place_id, offer_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM months)
