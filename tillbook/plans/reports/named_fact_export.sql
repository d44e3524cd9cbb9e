-- All named monthly deal facts, numbered in listing order.
SELECT row_number() OVER (
           ORDER BY business_id, place_id, offer_id, created_at, province_id,
                    province_name NULLS FIRST, deal_title NULLS FIRST,
                    place_name NULLS FIRST, business_name NULLS FIRST
       ) AS line_number,
       business_id, place_id, province_id, offer_id AS deal_id,
       booked, used, user_booked, user_used, created_at,
       province_name, deal_title, place_name, business_name
FROM ${named_facts}
WHERE kind = 'deal' AND grain = 'month'
