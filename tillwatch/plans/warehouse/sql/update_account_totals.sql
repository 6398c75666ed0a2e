SELECT account_pk, count(*) AS n_txns, coalesce(sum(cash), 0) AS total_cash,
       min(txn_time) AS first_txn_time, max(txn_time) AS last_txn_time,
       last(machine_id ORDER BY txn_time, txn_id) AS last_machine_id
FROM txns
WHERE account_pk IS NOT NULL
GROUP BY account_pk
