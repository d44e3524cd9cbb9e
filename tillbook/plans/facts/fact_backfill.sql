-- The facts of both kinds for every UTC day and month.
WITH counted AS (
    SELECT *, unnest(['day', 'month']) AS grain, unnest([day_end, month_end]) AS stamp,
           CASE WHEN kind = 'reservation' THEN coalesce(status, '') END AS counted_status
    FROM ${dated_bookings}
    WHERE business_id IS NOT NULL AND offer_id IS NOT NULL
)
SELECT kind, grain, business_id, place_id, offer_id, province_id,
       sum(booked)::BIGINT AS booked,
       sum(used)::BIGINT AS used,
       sum((counted_status = 'pending')::INT)::BIGINT AS amount_of_pending,
       sum((counted_status = 'canceled')::INT)::BIGINT AS amount_of_canceled,
       sum((counted_status = 'rejected')::INT)::BIGINT AS amount_of_rejected,
       sum((counted_status = 'accepted')::INT)::BIGINT AS amount_of_accepted,
       sum((counted_status = 'completed')::INT)::BIGINT AS amount_of_completed,
       count(DISTINCT user_id) AS user_booked,
       count(DISTINCT coalesce(user_id::VARCHAR, 'guest'))
           FILTER (status = 'completed') AS user_used,
       stamp AS created_at
FROM counted
JOIN ${listed_places} USING (place_id)
WHERE created_ms <= stamp * 1000
GROUP BY kind, grain, business_id, place_id, offer_id, province_id, stamp
