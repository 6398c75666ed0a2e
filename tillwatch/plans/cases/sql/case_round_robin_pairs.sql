WITH hands AS (
    SELECT case_id, list(public_id ORDER BY seq) AS ids FROM {{case_members}} GROUP BY case_id
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY txn_time DESC, txn_id DESC) AS place
    FROM {{case_transactions}}
)
SELECT case_id, place AS position, txn_id, machine_no,
       ids[(place - 1) % len(ids) + 1] AS paired_public_id,
       paired_public_id = public_id AS is_owner
FROM numbered JOIN hands USING (case_id)
