-- Monthly totals by kind and province, where a booking counts once in the all-province rows.
WITH regions AS (
    SELECT place_id, province_id FROM ${listed_places}
    UNION
    SELECT place_id, NULL FROM ${listed_places}
)
SELECT month_start, coalesce(kind, 'all') AS kind, province_id,
       sum(booked)::BIGINT AS booked,
       sum(used)::BIGINT AS used,
       count(DISTINCT business_id) AS business_count,
       count(DISTINCT user_id) AS users
FROM ${dated_bookings} b
JOIN regions USING (place_id)
WHERE created_ms IS NOT NULL
GROUP BY month_start, province_id, ROLLUP (b.kind)
