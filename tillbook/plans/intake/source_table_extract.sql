-- The rows, and the rows with a null, in each landed slice.
SELECT kind || '_bookings' AS table_name,
       coalesce(booking_day::VARCHAR, 'undated') AS slice_name,
       count(*) AS row_count,
       count(*) FILTER (
           booked = 0 OR business_id IS NULL OR place_id IS NULL OR offer_id IS NULL
           OR user_id IS NULL OR status IS NULL OR created_at IS NULL
       ) AS rows_with_null
FROM ${dated_bookings}
GROUP BY ALL
UNION ALL
SELECT 'businesses', 'all', count(*),
       count(*) FILTER (id IS NULL OR name IS NULL)
FROM businesses
UNION ALL
SELECT 'places', 'all', count(*),
       count(*) FILTER (id IS NULL OR province_id IS NULL OR name IS NULL)
FROM places
UNION ALL
SELECT 'provinces', 'all', count(*),
       count(*) FILTER (id IS NULL OR name IS NULL)
FROM provinces
UNION ALL
SELECT 'deals', 'all', count(*),
       count(*) FILTER (id IS NULL OR title IS NULL OR expire_at IS NULL)
FROM deals
UNION ALL
SELECT 'reservation_offers', 'all', count(*),
       count(*) FILTER (id IS NULL OR title IS NULL)
FROM reservation_offers
