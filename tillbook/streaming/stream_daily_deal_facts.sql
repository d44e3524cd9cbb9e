-- A drained stream leaves the same facts as a batch build of every day.
SELECT * FROM ${all_daily_deal_facts}
