SELECT *, volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY month), 0)::DOUBLE AS share,
       (rank() OVER (PARTITION BY month ORDER BY volume DESC))::INT AS volume_rank
FROM (
    SELECT date_trunc('month', day)::DATE AS month, operator, is_own, sum(volume) AS volume
    FROM {{operator_volumes}}
    GROUP BY ALL
)
