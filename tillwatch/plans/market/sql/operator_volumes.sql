SELECT 'own' AS operator, true AS is_own, day, volume FROM {{own_daily_volume}}
UNION ALL
SELECT source, false, day, volume FROM {{competitor_daily_volume}}
