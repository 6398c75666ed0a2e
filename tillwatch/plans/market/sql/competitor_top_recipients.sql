SELECT source, month,
       (row_number() OVER (PARTITION BY source, month ORDER BY volume DESC, sent_to))::INT
           AS position,
       sent_to, volume, n_lines,
       volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY source, month), 0)::DOUBLE AS share
FROM (
    SELECT source, date_trunc('month', day)::DATE AS month, sent_to, sum(amount) AS volume,
           count(*) AS n_lines
    FROM {{dated_lines}}
    WHERE sent_to IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY "position" <= 10
