-- Each merchant's bookings of both kinds by UTC hour.
SELECT business_id,
       epoch(date_trunc('hour', epoch_ms(created_ms)))::BIGINT AS hour_start,
       count(*) FILTER (kind = 'deal' AND booked = 1) AS deal_booked,
       count(*) FILTER (kind = 'deal' AND used = 1) AS deal_used,
       count(*) FILTER (kind = 'reservation' AND booked = 1) AS reservation_booked,
       count(*) FILTER (kind = 'reservation' AND used = 1) AS reservation_used
FROM ${dated_bookings}
WHERE business_id IS NOT NULL AND created_ms IS NOT NULL
GROUP BY ALL
