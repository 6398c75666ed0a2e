WITH flagged AS (
    SELECT 'stacked_accounts' AS screen, public_id FROM {{stacked_accounts}}
    UNION SELECT 'shared_wallets', public_id FROM {{shared_wallets}}
    UNION SELECT 'high_volume_customers', public_id FROM {{high_volume_customers}}
),
listed AS (
    SELECT * FROM flagged
    UNION ALL SELECT 'none', public_id FROM accounts ANTI JOIN flagged USING (public_id)
),
decided AS (
    SELECT public_id, bool_or(rejected = 'Yes') AS is_rejected
    FROM case_log WHERE rejected IN ('Yes', 'No') GROUP BY public_id
)
SELECT screen, count(public_id) AS n_accounts, count(is_rejected) AS n_reviewed,
       count(*) FILTER (WHERE is_rejected) AS n_rejected,
       n_rejected / nullif(n_reviewed, 0) AS hit_rate
FROM unnest(['stacked_accounts', 'shared_wallets', 'high_volume_customers', 'none']) AS s(screen)
LEFT JOIN listed USING (screen)
LEFT JOIN decided USING (public_id)
GROUP BY screen
