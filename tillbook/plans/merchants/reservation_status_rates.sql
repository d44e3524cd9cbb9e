-- The share of each status among a place's reservations of a month.
SELECT business_id, place_id, month_start,
       count(*) AS reservations,
       count(*) FILTER (status = 'pending') / count(*) AS pending_share,
       count(*) FILTER (status = 'canceled') / count(*) AS canceled_share,
       count(*) FILTER (status = 'rejected') / count(*) AS rejected_share,
       count(*) FILTER (status = 'accepted') / count(*) AS accepted_share,
       count(*) FILTER (status = 'completed') / count(*) AS completed_share,
       count(*) FILTER (
           status IS NULL
           OR status NOT IN ('pending', 'canceled', 'rejected', 'accepted', 'completed')
       ) / count(*) AS other_share,
       count(reservation_code) / count(*) AS coded_share
FROM ${dated_bookings}
WHERE kind = 'reservation'
  AND business_id IS NOT NULL AND place_id IS NOT NULL AND created_ms IS NOT NULL
GROUP BY ALL
