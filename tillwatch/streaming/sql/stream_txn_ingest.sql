SELECT date_trunc('month', txn_time)::DATE AS month,
       CASE WHEN public_id IS NULL THEN 'no_account'
            WHEN machine_no IS NULL THEN 'no_machine'
            WHEN cash IS NULL OR cash < 0 THEN 'bad_cash'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_txns, coalesce(sum(cash), 0) AS total_cash
FROM txns LEFT JOIN accounts USING (account_pk) LEFT JOIN machines USING (machine_id)
GROUP BY month, outcome
