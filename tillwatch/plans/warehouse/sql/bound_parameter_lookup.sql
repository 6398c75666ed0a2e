SELECT txn_id, public_id, txn_time, cash, wallet
FROM txns JOIN accounts USING (account_pk)
WHERE last_name = 'O''Vrendal' AND txn_time >= '2021-01-01' AND txn_time < '2024-01-01'
  AND cash >= 100
