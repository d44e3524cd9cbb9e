-- The distinct customers in the 1, 7 and 28 days that end with each of a merchant's days.
WITH visits AS (SELECT DISTINCT business_id, booking_day, user_id FROM ${dated_bookings})
SELECT d.business_id, d.booking_day,
       count(DISTINCT user_id) FILTER (d.booking_day - v.booking_day < 1) AS users_1d,
       count(DISTINCT user_id) FILTER (d.booking_day - v.booking_day < 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT business_id, booking_day FROM visits) d
JOIN visits v ON v.business_id = d.business_id AND d.booking_day - v.booking_day BETWEEN 0 AND 27
GROUP BY ALL
