SELECT case_id, txn_id, public_id, txn_time, cash, wallet
FROM {{case_members}} JOIN txns USING (account_pk)
WHERE txn_time > updated_at
