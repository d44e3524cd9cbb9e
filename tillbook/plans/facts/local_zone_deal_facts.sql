-- The deal facts of every whole day in New York.
SELECT business_id, place_id, province_id, deal_id,
       count(id) AS booked,
       count(*) FILTER (status = 'completed') AS used,
       count(DISTINCT user_id) AS user_booked,
       count(DISTINCT coalesce(user_id::VARCHAR, 'guest'))
           FILTER (status = 'completed') AS user_used,
       epoch(timezone('America/New_York', local_date + TIME '23:59:59'))::BIGINT AS created_at
FROM (
    SELECT *,
           timezone('America/New_York', timezone('UTC', epoch_ms(created_at)))::DATE AS local_date
    FROM deal_bookings
    WHERE business_id IS NOT NULL AND deal_id IS NOT NULL AND created_at IS NOT NULL
)
JOIN ${listed_places} USING (place_id)
GROUP BY business_id, place_id, province_id, deal_id, local_date
