SELECT row_number() OVER (ORDER BY machine_no DESC, created_at DESC, public_id) AS position,
       CASE WHEN row_number() OVER (PARTITION BY machine_no ORDER BY created_at DESC, public_id) = 1
            THEN machine_no END AS shown_machine_no,
       public_id, created_at
FROM {{stacked_accounts}}
