WITH rejections AS (SELECT * FROM {{log_with_amounts}} WHERE rejected = 'Yes')
SELECT sheet, reason, count(*) FILTER (WHERE amount <> 0) AS n_nonzero,
       coalesce(sum(amount), 0) AS total, avg(amount) AS mean_amount, max(amount) AS max_amount,
       is_total
FROM (
    SELECT sheet, reason, month_number AS amount, false AS is_total
    FROM rejections WHERE reason <> ''
    UNION ALL SELECT sheet, 'All', month_number, true FROM rejections
)
GROUP BY sheet, reason, is_total
