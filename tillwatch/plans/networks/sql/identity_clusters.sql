WITH RECURSIVE held AS {{account_identifiers}},
links AS (
    SELECT DISTINCT one.account_pk AS a, other.account_pk AS b
    FROM held AS one JOIN held AS other USING (kind, identifier)
),
reach(account_pk, origin) AS (
    SELECT account_pk, account_pk FROM accounts
    UNION
    SELECT b, origin FROM reach JOIN links ON a = account_pk WHERE origin < b
)
SELECT account_pk, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_accounts,
       coalesce(sum(cash) OVER (PARTITION BY cluster_id), 0) AS cluster_cash
FROM (SELECT account_pk, min(origin) AS cluster_id FROM reach GROUP BY account_pk)
LEFT JOIN (SELECT account_pk, sum(cash) AS cash FROM txns GROUP BY account_pk) USING (account_pk)
