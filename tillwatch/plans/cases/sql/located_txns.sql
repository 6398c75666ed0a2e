SELECT txn_id, txn_time, account_pk, machine_id, machine_no, street, city, state, zip,
       coalesce(contact_address NOT IN ('', 'N/A', '123 Main St.'), false) AS is_valid
FROM txns JOIN machines USING (machine_id) LEFT JOIN sites USING (site_id)
