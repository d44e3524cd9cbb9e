-- The reservation facts of September 2019, UTC.
SELECT * FROM ${all_monthly_reservation_facts} WHERE created_at = 1569887999
