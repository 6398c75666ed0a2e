SELECT machine_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS n_accounts, first(public_id ORDER BY created_at, public_id) AS first_public_id
FROM {{burst_members}}
GROUP BY machine_id, burst
HAVING n_accounts >= 3
