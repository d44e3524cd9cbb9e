-- Each deal's earliest expiry; null if it never expires.
SELECT id AS deal_id, min(expire_at) AS expire_at FROM deals GROUP BY id
