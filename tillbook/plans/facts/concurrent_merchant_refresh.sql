-- The daily facts of each requested slice, as of its latest request.
SELECT kind, business_id, place_id, offer_id, province_id,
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
       day_end AS created_at
FROM (
    SELECT *, CASE WHEN kind = 'reservation' THEN coalesce(status, '') END AS counted_status
    FROM ${dated_bookings}
) b
JOIN ${listed_places} USING (place_id)
WHERE offer_id IS NOT NULL
  AND EXISTS (
      SELECT 1
      FROM report_requests q
      WHERE q.report = 'daily_' || b.kind AND q.business_id = b.business_id
        AND q.requested_at * 1000 >= b.created_ms AND q.requested_at <= b.day_end
  )
GROUP BY kind, business_id, place_id, offer_id, province_id, day_end
