-- The facts of both kinds and grains, once for each combination of names that fits them.
SELECT f.*, v.name AS province_name, o.title AS deal_title,
       p.name AS place_name, b.name AS business_name
FROM ${fact_backfill} f
JOIN (SELECT DISTINCT id, name FROM businesses) b ON b.id = f.business_id
JOIN (SELECT DISTINCT id, name FROM places) p ON p.id = f.place_id
JOIN (SELECT DISTINCT id, name FROM provinces) v ON v.id = f.province_id
JOIN (
    SELECT 'deal' AS kind, id, title FROM deals
    UNION
    SELECT 'reservation', id, title FROM reservation_offers
) o ON o.kind = f.kind AND o.id = f.offer_id
