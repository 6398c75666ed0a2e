WITH flags AS (
    SELECT public_id, 'stacked' AS report, NULL::BIGINT AS band FROM {{stacked_accounts}}
    UNION ALL SELECT public_id, 'shared', NULL FROM {{shared_wallets}}
    UNION ALL SELECT public_id, 'volume', band FROM {{high_volume_customers}}
)
SELECT public_id,
       count(*) FILTER (WHERE report = 'stacked') AS n_stacked_machines,
       count(*) FILTER (WHERE report = 'shared') AS n_shared_wallets,
       max(band) AS band,
       count(DISTINCT report)::INT AS n_reports,
       CASE
           WHEN public_id IN (SELECT public_id FROM case_log WHERE rejected = 'Yes') THEN 'rejected'
           WHEN public_id IN (SELECT public_id FROM case_log WHERE rejected = 'No') THEN 'cleared'
           WHEN public_id IN (SELECT public_id FROM case_log) THEN 'open'
           ELSE 'new'
       END AS review_state
FROM flags
GROUP BY public_id
