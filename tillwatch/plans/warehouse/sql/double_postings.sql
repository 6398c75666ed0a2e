SELECT txn_id, min(txn_id) OVER copies AS original_txn_id, count(*) OVER copies AS n_postings,
       account_pk, txn_time, cash
FROM txns
WINDOW copies AS (
    PARTITION BY account_pk, machine_id, site_id, txn_time, txn_type, status, cash, currency,
                 crypto, coin, wallet
)
QUALIFY txn_id > original_txn_id
