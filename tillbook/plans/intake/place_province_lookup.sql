-- Each place with the id and name of each of its listed provinces.
SELECT DISTINCT p.id AS place_id, p.province_id, v.name AS province_name
FROM places p
JOIN provinces v ON v.id = p.province_id
WHERE p.id IS NOT NULL
