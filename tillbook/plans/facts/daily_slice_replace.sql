-- Requested slices hold the facts of the changed bookings, all others those of the original ones.
WITH requested AS (
    SELECT business_id, epoch(epoch_ms(requested_at * 1000)::DATE)::BIGINT + 86399 AS created_at
    FROM report_requests
    WHERE report = 'daily_deal'
)
SELECT * FROM ${all_daily_deal_facts} ANTI JOIN requested USING (business_id, created_at)
UNION ALL
SELECT * FROM ${changed_daily_deal_facts} SEMI JOIN requested USING (business_id, created_at)
