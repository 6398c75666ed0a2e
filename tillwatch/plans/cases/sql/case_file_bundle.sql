WITH stored AS (
    SELECT case_id, 'case_identity' AS section FROM {{case_identity}}
    UNION ALL SELECT case_id, 'case_creation_locations' FROM {{case_creation_locations}}
    UNION ALL SELECT case_id, 'case_ledger' FROM {{case_ledger}}
    UNION ALL SELECT case_id, 'case_transaction_locations' FROM {{case_transaction_locations}}
    UNION ALL SELECT case_id, 'case_wallet_totals' FROM {{case_wallet_totals}}
),
sections AS (
    SELECT DISTINCT case_id,
           unnest(['case_identity', 'case_creation_locations', 'case_ledger',
                   'case_transaction_locations', 'case_wallet_totals']) AS section
    FROM case_requests
)
SELECT case_id, section, count(stored.section) AS n_rows
FROM sections LEFT JOIN stored USING (case_id, section)
GROUP BY case_id, section
