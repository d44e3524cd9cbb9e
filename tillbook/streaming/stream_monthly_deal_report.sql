-- A drained stream leaves the deal report entries of every month.
SELECT * EXCLUDE (grain) FROM ${deal_entries} WHERE grain = 'month'
