SELECT public_id, least(floor(sum(cash))::BIGINT // 100000, 10) * 100000 AS band,
       sum(cash) AS total_cash, count(*) AS n_txns, max(txn_time) AS last_txn_time
FROM txns JOIN accounts USING (account_pk)
GROUP BY public_id
HAVING total_cash >= 100000
