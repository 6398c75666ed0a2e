WITH flagged AS (
    SELECT 'txns' AS table_name, to_json(t) AS content,
           account_pk IS NULL OR machine_id IS NULL OR site_id IS NULL AS has_null,
           (account_pk IS NOT NULL AND account_pk NOT IN (SELECT account_pk FROM accounts))
           OR (machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines))
           OR (site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites)) AS has_unknown
    FROM txns AS t
    UNION ALL
    SELECT 'accounts', to_json(t), created_machine_id IS NULL,
           created_machine_id IS NOT NULL
           AND created_machine_id NOT IN (SELECT machine_id FROM machines)
    FROM accounts AS t
    UNION ALL
    SELECT 'account_documents', to_json(t), false,
           account_pk NOT IN (SELECT account_pk FROM accounts)
    FROM account_documents AS t
    UNION ALL
    SELECT 'account_phones', to_json(t), false, account_pk NOT IN (SELECT account_pk FROM accounts)
    FROM account_phones AS t
    UNION ALL
    SELECT 'machines', to_json(t), false, false FROM machines AS t
    UNION ALL
    SELECT 'sites', to_json(t), false, false FROM sites AS t
    UNION ALL
    SELECT 'collections', to_json(t), machine_id IS NULL,
           machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machines)
    FROM collections AS t
    UNION ALL
    SELECT 'machine_groups', to_json(t), false, machine_id NOT IN (SELECT machine_id FROM machines)
    FROM machine_groups AS t
)
SELECT table_name, count(content) AS n_rows, count(content) - count(DISTINCT content) AS n_repeats,
       count(*) FILTER (WHERE has_null) AS n_null_refs,
       count(*) FILTER (WHERE has_unknown) AS n_unknown_refs
FROM unnest(['txns', 'accounts', 'account_documents', 'account_phones', 'machines', 'sites',
             'collections', 'machine_groups']) AS listed(table_name)
LEFT JOIN flagged USING (table_name)
GROUP BY table_name
