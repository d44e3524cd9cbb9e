-- Each place with each of its provinces that the provinces table lists.
SELECT DISTINCT id AS place_id, province_id
FROM places
WHERE id IS NOT NULL AND province_id IN (SELECT id FROM provinces)
