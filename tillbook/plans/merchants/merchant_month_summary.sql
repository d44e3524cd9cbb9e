-- Each merchant's month across both kinds of booking.
SELECT *, (deal_used + reservation_used) / nullif(deal_booked + reservation_booked, 0) AS use_rate
FROM (
    SELECT business_id, month_start,
           count(*) FILTER (kind = 'deal' AND booked = 1) AS deal_booked,
           count(*) FILTER (kind = 'deal' AND used = 1) AS deal_used,
           count(*) FILTER (kind = 'reservation' AND booked = 1) AS reservation_booked,
           count(*) FILTER (kind = 'reservation' AND used = 1) AS reservation_used,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (kind = 'deal')
               + count(DISTINCT user_id) FILTER (kind = 'reservation')
               - count(DISTINCT user_id) AS users_both
    FROM ${dated_bookings}
    WHERE business_id IS NOT NULL AND created_ms IS NOT NULL
    GROUP BY ALL
)
