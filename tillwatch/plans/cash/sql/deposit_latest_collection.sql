SELECT row_id, terminal, settle_date, amount, collection_id,
       amount::DECIMAL(38, 2) - total AS difference,
       (settle_date - collected_at::DATE)::INT AS days_waited
FROM {{deposit_sheet_load}}
LEFT JOIN (SELECT * FROM collections JOIN machines USING (machine_id) WHERE total > 0)
       ON machine_no = terminal AND collected_at::DATE <= settle_date
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY collected_at DESC, collection_id DESC) = 1
