SELECT txn_id, wallet, account_pk,
       lag(txn_id) OVER turns AS previous_txn_id,
       lag(account_pk) OVER turns AS previous_account_pk,
       (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER turns)) // 1000000 AS gap_seconds,
       coalesce(machine_id = lag(machine_id) OVER turns, false) AS same_machine
FROM txns
WHERE account_pk IS NOT NULL AND wallet NOT IN ('', 'HOUSE', 'VAULT')
WINDOW turns AS (PARTITION BY wallet ORDER BY txn_time, txn_id)
QUALIFY previous_account_pk <> account_pk AND gap_seconds < 86400
