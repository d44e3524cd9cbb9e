-- Every phone row, and whether it has 10 or 11 characters that are all numeric.
SELECT user_id, phone,
       coalesce(length(phone) IN (10, 11) AND regexp_full_match(phone, '\p{N}+'), false) AS is_valid
FROM user_phones
