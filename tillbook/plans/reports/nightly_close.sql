-- The totals of the four fact tables and four reports for 2019-09-23 and its month.
WITH outputs AS (
    SELECT report || unnest(['_facts', '_report']) AS output_name, stamp::BIGINT AS created_at
    FROM (
        VALUES ('daily_deal', 1569283199), ('daily_reservation', 1569283199),
               ('monthly_deal', 1569887999), ('monthly_reservation', 1569887999)
    ) reports (report, stamp)
),
stored AS (
    SELECT if(grain = 'day', 'daily_', 'monthly_') || kind || '_facts' AS output_name,
           created_at, business_id, booked, used
    FROM ${fact_backfill}
    UNION ALL
    SELECT report || '_report', created_at, business_id, sum(booked), sum(used)
    FROM ${report_lines}
    GROUP BY report, created_at, business_id, offer_id
)
SELECT output_name, created_at,
       count(business_id) AS row_count,
       count(DISTINCT business_id) AS business_count,
       coalesce(sum(booked), 0)::BIGINT AS booked,
       coalesce(sum(used), 0)::BIGINT AS used
FROM outputs
LEFT JOIN stored USING (output_name, created_at)
GROUP BY output_name, created_at
