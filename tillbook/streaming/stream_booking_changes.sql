-- A drained stream leaves the same facts as a batch build from the changed bookings.
SELECT * FROM ${changed_daily_deal_facts}
