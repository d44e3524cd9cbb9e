-- Both kinds of booking, with their UTC day and month and what each row counts as.
WITH both_kinds AS (
    SELECT 'deal' AS kind, id, NULL::VARCHAR AS reservation_code, business_id, place_id,
           deal_id AS offer_id, user_id, status, created_at, created_at AS created_ms,
           (id IS NOT NULL)::INT AS booked,
           (status IS NOT DISTINCT FROM 'completed')::INT AS used
    FROM deal_bookings
    UNION ALL
    SELECT 'reservation', NULL, reservation_code, business_id, place_id,
           deal_reservation_id, user_id, status, created_at, created_at * 1000,
           (reservation_code IS NOT NULL)::INT,
           (reservation_code IS NOT NULL AND status IS NOT DISTINCT FROM 'completed')::INT
    FROM reservation_bookings
)
SELECT *,
       date_trunc('month', booking_day)::DATE AS month_start,
       epoch(booking_day)::BIGINT + 86399 AS day_end,
       epoch(last_day(booking_day))::BIGINT + 86399 AS month_end
FROM (SELECT *, epoch_ms(created_ms)::DATE AS booking_day FROM both_kinds)
