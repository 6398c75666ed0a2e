SELECT row_id, settle_date, amount, count(collection_id) AS n_matches,
       last(collection_id ORDER BY collected_at, collection_id) AS collection_id
FROM {{deposit_sheet_load}}
LEFT JOIN (SELECT DISTINCT * FROM {{collection_records}})
       ON machine_no = notes AND total = amount
      AND settle_date - collected_at::DATE BETWEEN 0 AND 14
WHERE outcome = 'ok'
GROUP BY row_id, settle_date, amount
