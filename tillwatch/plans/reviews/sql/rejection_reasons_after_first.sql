SELECT sheet, row_number() OVER (PARTITION BY sheet ORDER BY reason) - 1 AS position, reason,
       count(*) AS n_cases
FROM case_log
WHERE rejected = 'Yes'
GROUP BY sheet, reason
QUALIFY "position" > 0
