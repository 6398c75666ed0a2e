SELECT month, wallet, count(*) AS n_accounts, coalesce(sum(cash), 0) AS total_cash,
       list(first_time ORDER BY first_time)[2] AS shared_since
FROM (
    SELECT date_trunc('month', txn_time)::DATE AS month, wallet, account_pk, sum(cash) AS cash,
           min(txn_time) AS first_time
    FROM txns SEMI JOIN accounts USING (account_pk)
    WHERE wallet NOT IN ('HOUSE', 'VAULT')
    GROUP BY ALL
)
GROUP BY month, wallet
HAVING n_accounts >= 2
