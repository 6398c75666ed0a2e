SELECT unnest((SELECT list(DISTINCT source) FROM competitor_export)) AS source,
       'own' AS series, day, volume AS own_volume, NULL::DECIMAL(38, 8) AS competitor_volume
FROM {{own_daily_volume}}
UNION ALL
SELECT source, 'competitor', day, NULL, volume FROM {{competitor_daily_volume}}
