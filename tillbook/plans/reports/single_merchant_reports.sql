-- The share that the merchant with the most deal bookings has in the reports for everyone.
SELECT *
FROM ${report_lines}
WHERE business_id = (
    SELECT business_id
    FROM deal_bookings
    WHERE business_id IS NOT NULL
    GROUP BY business_id
    ORDER BY count(*) DESC, business_id
    LIMIT 1
)
