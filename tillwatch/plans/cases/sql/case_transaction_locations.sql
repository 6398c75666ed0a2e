SELECT DISTINCT case_id, machine_no, street, city, state, zip
FROM (SELECT DISTINCT case_id, account_pk, machine_no FROM {{case_transactions}}) AS m
JOIN {{located_txns}} AS t USING (machine_no)
WHERE is_valid OR t.account_pk = m.account_pk
QUALIFY row_number() OVER (
    PARTITION BY case_id, m.account_pk, machine_no
    ORDER BY CASE WHEN is_valid AND t.account_pk = m.account_pk THEN 1
                  WHEN is_valid THEN 2
                  ELSE 3 END,
             txn_time DESC, txn_id DESC
) = 1
