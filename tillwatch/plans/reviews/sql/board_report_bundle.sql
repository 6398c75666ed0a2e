WITH stored AS (
    SELECT sheet, 'summary' AS table_name FROM {{rejection_summary}}
    UNION ALL SELECT sheet, dimension || '_' || metric FROM {{rejection_kpis}}
),
listed AS (
    SELECT DISTINCT sheet,
           unnest(['summary', 'reason_count', 'reason_month_sum', 'reason_month_mean',
                   'reason_month_max', 'reason_life_sum', 'reason_life_mean', 'reason_life_max',
                   'department_count', 'department_month_sum', 'department_life_sum']) AS table_name
    FROM case_log
)
SELECT sheet, table_name, count(stored.sheet) AS n_rows
FROM listed LEFT JOIN stored USING (sheet, table_name)
GROUP BY sheet, table_name
