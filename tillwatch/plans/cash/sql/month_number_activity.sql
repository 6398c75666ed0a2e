SELECT machine_no, year(txn_time)::INT AS txn_year, count(*) AS n_txns,
       count(DISTINCT account_pk) AS n_accounts, sum(cash) AS total_cash
FROM txns JOIN machines USING (machine_id)
WHERE month(txn_time) BETWEEN 11 AND 12
GROUP BY machine_no, txn_year
