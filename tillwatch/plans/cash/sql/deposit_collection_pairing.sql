WITH banked AS (
    SELECT notes AS serial, amount, row_id, settle_date,
           row_number() OVER (PARTITION BY notes, amount ORDER BY settle_date, row_id) AS turn
    FROM {{deposit_sheet_load}}
    WHERE outcome = 'ok'
),
collected AS (
    SELECT machine_no AS serial, total AS amount, collection_id, collected_at,
           row_number() OVER (PARTITION BY machine_no, total ORDER BY collected_at, collection_id)
               AS turn
    FROM (SELECT DISTINCT * FROM {{collection_records}})
)
SELECT serial, amount, row_id, collection_id,
       CASE WHEN collection_id IS NULL THEN 'no_collection'
            WHEN row_id IS NULL THEN 'no_deposit'
            ELSE 'paired' END AS outcome,
       (settle_date - collected_at::DATE)::INT AS days_to_settle
FROM banked FULL JOIN collected USING (serial, amount, turn)
