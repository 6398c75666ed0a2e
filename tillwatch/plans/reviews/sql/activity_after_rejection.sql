SELECT public_id, rejected_month, count(*) AS n_txns, coalesce(sum(cash), 0) AS total_cash,
       min(txn_time) AS first_txn_time, max(txn_time) AS last_txn_time
FROM (
    SELECT public_id, min(month) AS rejected_month
    FROM {{dated_decisions}} WHERE rejected = 'Yes' GROUP BY public_id
)
JOIN accounts USING (public_id)
JOIN txns USING (account_pk)
WHERE status = 1 AND txn_time >= rejected_month + INTERVAL 1 MONTH
GROUP BY public_id, rejected_month
