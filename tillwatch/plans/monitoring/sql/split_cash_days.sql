SELECT wallet, txn_time::DATE AS day, sum(cash) AS total_cash, max(cash) AS largest_cash,
       count(*) AS n_txns, count(DISTINCT account_pk) AS n_accounts,
       count(DISTINCT machine_id) AS n_machines
FROM txns
WHERE txn_type = 0 AND status = 1 AND currency = 'USD' AND cash > 0
  AND wallet NOT IN ('', 'HOUSE', 'VAULT')
GROUP BY wallet, day
HAVING total_cash > 10000 AND largest_cash <= 10000
