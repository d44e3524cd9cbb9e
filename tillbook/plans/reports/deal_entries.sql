-- The deal report entries of every day and month, before any expiry gate.
SELECT grain, business_id, created_at, offer_id AS deal_id,
       list(
           struct_pack(place_id, booked, used, user_booked, user_used,
                       province_name, deal_title, place_name, business_name)
           ORDER BY place_id, province_name NULLS FIRST, deal_title NULLS FIRST,
                    place_name NULLS FIRST, business_name NULLS FIRST
       ) AS places
FROM ${named_facts}
WHERE kind = 'deal'
GROUP BY grain, business_id, created_at, offer_id
