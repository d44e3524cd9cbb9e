-- The deal facts of every UTC day, with the change log applied to the bookings.
SELECT business_id, place_id, province_id, deal_id,
       count(id) AS booked,
       count(*) FILTER (status = 'completed') AS used,
       count(DISTINCT user_id) AS user_booked,
       count(DISTINCT coalesce(user_id::VARCHAR, 'guest'))
           FILTER (status = 'completed') AS user_used,
       day_end AS created_at
FROM (
    SELECT *, epoch(epoch_ms(created_at)::DATE)::BIGINT + 86399 AS day_end
    FROM ${deal_booking_upsert}
) b
JOIN ${listed_places} USING (place_id)
WHERE business_id IS NOT NULL AND deal_id IS NOT NULL AND b.created_at <= day_end * 1000
GROUP BY business_id, place_id, province_id, deal_id, day_end
