-- The reservation entries of 2019-09-23.
SELECT * EXCLUDE (grain) FROM ${reservation_entries} WHERE grain = 'day' AND created_at = 1569283199
