-- The reservation report entries of every day and month.
SELECT grain, business_id, created_at, offer_id AS reservation_id,
       list(
           struct_pack(place_id, booked, used, amount_of_pending, amount_of_canceled,
                       amount_of_rejected, amount_of_accepted, amount_of_completed,
                       user_booked, user_used, province_name, deal_title, place_name, business_name)
           ORDER BY place_id, province_name NULLS FIRST, deal_title NULLS FIRST,
                    place_name NULLS FIRST, business_name NULLS FIRST
       ) AS places
FROM ${named_facts}
WHERE kind = 'reservation'
GROUP BY grain, business_id, created_at, offer_id
