-- The booking ids and reservation codes that have two rows or more.
SELECT kind, coalesce(id::VARCHAR, reservation_code) AS booking_key,
       count(*) AS copies,
       count(DISTINCT (business_id, place_id, offer_id, user_id, status, created_at)) AS variants,
       count(DISTINCT business_id) AS business_count,
       count(*) FILTER (status = 'completed') AS completed
FROM ${dated_bookings}
WHERE booked = 1
GROUP BY kind, booking_key
HAVING copies > 1
