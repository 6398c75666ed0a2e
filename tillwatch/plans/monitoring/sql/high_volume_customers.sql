SELECT least(floor(sum(cash))::BIGINT // 100000, 10) * 100000 AS band, public_id,
       sum(cash) AS total_cash
FROM txns JOIN accounts USING (account_pk)
WHERE txn_time < '2024-01-11'
GROUP BY public_id
HAVING sum(cash) >= 100000 AND max(txn_time) >= '2024-01-01'
