SELECT *, (txn_time AT TIME ZONE 'America/Chicago' AT TIME ZONE 'UTC')::DATE AS day
FROM txns
WHERE status = 1 AND txn_type IN (0, 2)
