WITH rejections AS (SELECT * FROM {{log_with_amounts}} WHERE rejected = 'Yes')
SELECT sheet, 'reason' AS dimension, reason AS label,
       unnest(['count', 'month_sum', 'month_mean', 'month_max',
               'life_sum', 'life_mean', 'life_max']) AS metric,
       unnest([count(*)::DOUBLE,
               coalesce(sum(month_number), 0), avg(month_number), max(month_number),
               coalesce(sum(life_number), 0), avg(life_number), max(life_number)]) AS value
FROM rejections GROUP BY sheet, reason
UNION ALL
SELECT sheet, 'department', department, unnest(['count', 'month_sum', 'life_sum']),
       unnest([count(*)::DOUBLE, coalesce(sum(month_number), 0), coalesce(sum(life_number), 0)])
FROM rejections GROUP BY sheet, department
