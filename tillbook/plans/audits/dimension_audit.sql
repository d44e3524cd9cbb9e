-- The dimension ids that do not have exactly one row.
WITH listed AS (
    SELECT table_name, id, count(*) AS dimension_rows, count(DISTINCT content) AS variants
    FROM (
        SELECT 'businesses' AS table_name, id, [name] AS content FROM businesses
        UNION ALL SELECT 'places', id, [province_id::VARCHAR, name] FROM places
        UNION ALL SELECT 'provinces', id, [name] FROM provinces
        UNION ALL SELECT 'deals', id, [title, expire_at::VARCHAR] FROM deals
        UNION ALL SELECT 'reservation_offers', id, [title] FROM reservation_offers
    )
    GROUP BY ALL
),
referred AS (
    SELECT table_name, id, count(*) AS referring_rows
    FROM (
        SELECT unnest(['businesses', 'places', 'deals']) AS table_name,
               unnest([business_id, place_id, deal_id]) AS id
        FROM deal_bookings
        UNION ALL
        SELECT unnest(['businesses', 'places', 'reservation_offers']),
               unnest([business_id, place_id, deal_reservation_id])
        FROM reservation_bookings
        UNION ALL
        SELECT 'provinces', province_id FROM places
    )
    GROUP BY ALL
)
SELECT table_name, id,
       CASE
           WHEN dimension_rows IS NULL THEN 'missing'
           WHEN variants > 1 THEN 'conflicting'
           ELSE 'repeated'
       END AS problem,
       coalesce(dimension_rows, 0) AS dimension_rows,
       coalesce(variants, 0) AS variants,
       coalesce(referring_rows, 0) AS referring_rows
FROM listed
FULL JOIN referred USING (table_name, id)
WHERE id IS NOT NULL AND dimension_rows IS DISTINCT FROM 1
