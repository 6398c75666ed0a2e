SELECT DISTINCT case_id, machine_no, t.street, t.city, t.state, t.zip
FROM {{case_members}} AS m JOIN {{located_txns}} AS t ON t.machine_id = m.created_machine_id
WHERE is_valid OR t.account_pk = m.account_pk
