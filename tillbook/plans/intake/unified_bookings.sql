-- Every booking of either kind in one shape.
SELECT kind, id, reservation_code, business_id, place_id, offer_id, user_id, status,
       created_ms, day_end, month_end, booked, used
FROM ${dated_bookings}
