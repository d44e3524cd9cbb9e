-- Each merchant's distinct customers.
SELECT DISTINCT business_id, user_id
FROM ${dated_bookings}
WHERE business_id IS NOT NULL AND user_id IS NOT NULL
