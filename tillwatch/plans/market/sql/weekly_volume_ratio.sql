WITH theirs AS {{competitor_daily_volume}},
ours AS (
    SELECT unnest((SELECT list(DISTINCT source) FROM theirs)) AS source, day, volume
    FROM {{own_daily_volume}}
)
SELECT source, day, ours.volume AS own_volume, theirs.volume AS competitor_volume,
       coalesce(sum(ours.volume) OVER seven_days, 0) AS own_week,
       coalesce(sum(theirs.volume) OVER seven_days, 0) AS competitor_week,
       own_week::DOUBLE / nullif(competitor_week, 0)::DOUBLE AS ratio
FROM ours FULL JOIN theirs USING (source, day)
WINDOW seven_days AS (PARTITION BY source ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
