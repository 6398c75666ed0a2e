SELECT sheet, reason, coalesce(sum(month_number), 0) AS total,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY sheet), 0)::DOUBLE AS share
FROM {{log_with_amounts}}
WHERE rejected = 'Yes'
GROUP BY sheet, reason
