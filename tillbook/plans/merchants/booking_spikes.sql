-- The days with 10 bookings or more and over three times the mean of the 28 days before.
WITH days AS (
    SELECT business_id, booking_day, count(*) AS bookings FROM ${dated_bookings} GROUP BY ALL
)
SELECT *, bookings / (prior_bookings / 28) AS spike_ratio
FROM (
    SELECT d.business_id, d.booking_day, d.bookings, sum(p.bookings)::BIGINT AS prior_bookings
    FROM days d
    JOIN days p ON p.business_id = d.business_id AND d.booking_day - p.booking_day BETWEEN 1 AND 28
    GROUP BY ALL
)
WHERE bookings >= 10 AND bookings * 28 > prior_bookings * 3
