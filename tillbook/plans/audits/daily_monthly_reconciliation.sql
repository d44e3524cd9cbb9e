-- Each monthly deal fact beside the totals of its daily facts.
SELECT *, booked = daily_booked AND used = daily_used AS balanced
FROM (
    SELECT m.business_id, m.place_id, m.province_id, m.deal_id, m.created_at,
           m.booked, m.used, m.user_booked,
           count(d.created_at) AS active_days,
           coalesce(sum(d.booked), 0)::BIGINT AS daily_booked,
           coalesce(sum(d.used), 0)::BIGINT AS daily_used,
           coalesce(sum(d.user_booked), 0)::BIGINT AS daily_user_booked,
           coalesce(max(d.user_booked), 0) AS peak_user_booked
    FROM ${all_monthly_deal_facts} m
    LEFT JOIN ${all_daily_deal_facts} d
        ON d.business_id = m.business_id AND d.place_id = m.place_id
        AND d.province_id = m.province_id AND d.deal_id = m.deal_id
        AND last_day(epoch_ms(d.created_at * 1000)) = epoch_ms(m.created_at * 1000)::DATE
    GROUP BY ALL
)
