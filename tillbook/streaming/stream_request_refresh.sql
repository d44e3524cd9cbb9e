-- The reservation facts of each requested slice, as of its latest request.
SELECT business_id, place_id, offer_id AS deal_reservation_id, province_id,
       sum(booked)::BIGINT AS booked,
       sum(used)::BIGINT AS used,
       count(*) FILTER (status = 'pending') AS amount_of_pending,
       count(*) FILTER (status = 'canceled') AS amount_of_canceled,
       count(*) FILTER (status = 'rejected') AS amount_of_rejected,
       count(*) FILTER (status = 'accepted') AS amount_of_accepted,
       count(*) FILTER (status = 'completed') AS amount_of_completed,
       count(DISTINCT user_id) AS user_booked,
       count(DISTINCT coalesce(user_id::VARCHAR, 'guest'))
           FILTER (status = 'completed') AS user_used,
       day_end AS created_at
FROM ${dated_bookings} r
JOIN ${listed_places} USING (place_id)
WHERE kind = 'reservation' AND offer_id IS NOT NULL
  AND EXISTS (
      SELECT 1
      FROM report_requests q
      WHERE q.report = 'daily_reservation' AND q.business_id = r.business_id
        AND q.requested_at BETWEEN r.created_at AND r.day_end
  )
GROUP BY business_id, place_id, offer_id, province_id, day_end
