-- The monthly deal facts that differ between full builds before and after the changes.
SELECT business_id, place_id, province_id, deal_id, created_at,
       CASE
           WHEN o.booked IS NULL THEN 'added'
           WHEN n.booked IS NULL THEN 'removed'
           ELSE 'changed'
       END AS change_type,
       o.booked AS old_booked, o.used AS old_used,
       o.user_booked AS old_user_booked, o.user_used AS old_user_used,
       n.booked AS new_booked, n.used AS new_used,
       n.user_booked AS new_user_booked, n.user_used AS new_user_used
FROM ${all_monthly_deal_facts} o
FULL JOIN ${changed_monthly_deal_facts} n
    USING (business_id, place_id, province_id, deal_id, created_at)
WHERE [o.booked, o.used, o.user_booked, o.user_used]
    IS DISTINCT FROM [n.booked, n.used, n.user_booked, n.user_used]
