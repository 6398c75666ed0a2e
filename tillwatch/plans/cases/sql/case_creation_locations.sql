SELECT DISTINCT case_id, machine_no, t.street, t.city, t.state, t.zip
FROM {{case_members}} AS m JOIN {{located_txns}} AS t ON t.machine_id = m.created_machine_id
WHERE is_valid OR t.account_pk = m.account_pk
QUALIFY row_number() OVER (
    PARTITION BY case_id, m.account_pk
    ORDER BY CASE WHEN is_valid AND t.account_pk = m.account_pk THEN 1
                  WHEN is_valid THEN 2
                  ELSE 3 END,
             txn_time DESC, txn_id DESC
) = 1
