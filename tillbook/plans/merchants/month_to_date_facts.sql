-- For each daily reservation fact, the counts from the start of its month through its day.
SELECT d.business_id, d.place_id, d.deal_reservation_id, d.province_id, d.created_at,
       sum(r.booked)::BIGINT AS booked,
       sum(r.used)::BIGINT AS used,
       count(DISTINCT user_id) AS user_booked,
       count(DISTINCT coalesce(user_id::VARCHAR, 'guest'))
           FILTER (status = 'completed') AS user_used
FROM ${all_daily_reservation_facts} d
JOIN ${dated_bookings} r
    ON r.kind = 'reservation' AND r.business_id = d.business_id AND r.place_id = d.place_id
    AND r.offer_id = d.deal_reservation_id AND d.created_at BETWEEN r.created_at AND r.month_end
GROUP BY ALL
