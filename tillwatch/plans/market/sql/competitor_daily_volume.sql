WITH lines AS {{dated_lines}}
SELECT source, day, coalesce(sum(amount), 0) AS volume
FROM (
    SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM lines GROUP BY source
)
LEFT JOIN lines USING (source, day)
GROUP BY source, day
