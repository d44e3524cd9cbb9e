-- The reservation facts of the months that ended before 2019-12-01, UTC.
SELECT * FROM ${all_monthly_reservation_facts} WHERE created_at < 1575158400
