-- For each user, everyone who can be reached through shared valid phone numbers.
WITH RECURSIVE numbers AS (
    SELECT DISTINCT user_id, phone FROM ${phone_validation} WHERE is_valid AND user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM numbers a JOIN numbers b USING (phone)
),
reach AS (
    SELECT user_id, user_id AS reached FROM user_phones WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
