-- The named daily facts of all dates for each deal and place with a fact on 2019-09-23.
SELECT business_id, place_id, province_id, offer_id AS deal_id,
       booked, used, user_booked, user_used, created_at,
       province_name, deal_title, place_name, business_name
FROM ${named_facts}
WHERE kind = 'deal' AND grain = 'day'
QUALIFY bool_or(created_at = 1569283199) OVER (PARTITION BY business_id, place_id, offer_id)
