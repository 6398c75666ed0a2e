WITH reviews AS {{dated_decisions}},
grid AS (
    SELECT department,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM reviews))
               ::DATE AS month
    FROM (SELECT DISTINCT department FROM reviews)
),
counts AS (
    SELECT month, department, count(rejected) AS n_reviews,
           count(*) FILTER (WHERE rejected = 'Yes') AS n_rejected
    FROM grid LEFT JOIN reviews USING (month, department)
    GROUP BY month, department
)
SELECT *, n_rejected / nullif(n_reviews, 0) AS rejection_rate,
       n_rejected - lag(n_rejected) OVER (PARTITION BY department ORDER BY month)
           AS rejected_change,
       (sum(n_rejected) OVER (PARTITION BY department, year(month) ORDER BY month))::BIGINT
           AS rejected_in_year
FROM counts
