SELECT 'stacked_accounts' AS report, count(*) AS n_rows, count(DISTINCT public_id) AS n_accounts,
       NULL::DECIMAL(38, 2) AS total_cash
FROM {{stacked_accounts}}
UNION ALL
SELECT 'shared_wallets', count(*), count(DISTINCT public_id), sum(cash_sent)
FROM {{shared_wallets}}
UNION ALL
SELECT 'high_volume_customers', count(*), count(DISTINCT public_id), sum(total_cash)
FROM {{high_volume_customers}}
