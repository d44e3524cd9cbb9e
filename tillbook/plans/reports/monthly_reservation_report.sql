-- The reservation entries of September 2019.
SELECT * EXCLUDE (grain)
FROM ${reservation_entries}
WHERE grain = 'month' AND created_at = 1569887999
