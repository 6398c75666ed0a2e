WITH RECURSIVE members AS {{case_members}},
links AS (
    SELECT DISTINCT one.case_id AS a, other.case_id AS b
    FROM members AS one JOIN members AS other USING (account_pk)
),
reach(case_id, origin) AS (
    SELECT case_id, case_id FROM members
    UNION
    SELECT b, origin FROM reach JOIN links ON a = case_id WHERE origin < b
)
SELECT DISTINCT case_id, group_id,
       count(DISTINCT case_id) OVER (PARTITION BY group_id) AS n_cases,
       count(DISTINCT account_pk) OVER (PARTITION BY group_id) AS n_accounts
FROM (SELECT case_id, min(origin) AS group_id FROM reach GROUP BY case_id)
JOIN members USING (case_id)
QUALIFY n_cases > 1
