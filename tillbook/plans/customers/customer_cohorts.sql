-- Each merchant's customers of a month, by the month of their first booking there.
WITH visits AS (
    SELECT DISTINCT business_id, user_id, month_start AS active_month
    FROM ${dated_bookings}
    WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND created_ms IS NOT NULL
),
members AS (
    SELECT business_id, user_id, min(active_month) AS cohort_month FROM visits GROUP BY ALL
),
cohorts AS (
    SELECT business_id, cohort_month, count(*) AS cohort_users FROM members GROUP BY ALL
)
SELECT business_id, cohort_month, active_month,
       count(*) AS users, cohort_users, count(*) / cohort_users AS retention
FROM visits
JOIN members USING (business_id, user_id)
JOIN cohorts USING (business_id, cohort_month)
GROUP BY business_id, cohort_month, active_month, cohort_users
