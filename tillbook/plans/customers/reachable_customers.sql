-- Each merchant's customers by whether they have a valid phone, only invalid ones or none.
SELECT business_id,
       count(*) AS users,
       count(*) FILTER (valid_phones > 0) AS reachable,
       count(*) FILTER (valid_phones = 0) AS invalid_only,
       count(*) FILTER (valid_phones IS NULL) AS unlisted
FROM ${merchant_customers}
LEFT JOIN (
    SELECT user_id, count(*) FILTER (is_valid) AS valid_phones FROM ${phone_validation} GROUP BY ALL
) USING (user_id)
GROUP BY ALL
