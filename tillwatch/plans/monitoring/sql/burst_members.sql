WITH marked AS (
    SELECT account_pk, public_id, created_machine_id AS machine_id, created_at,
           coalesce(created_at >= lag(created_at) OVER machine + INTERVAL 1 HOUR, true) AS is_first
    FROM accounts
    WHERE enhanced IS NULL AND created_at IS NOT NULL AND created_machine_id IS NOT NULL
    WINDOW machine AS (PARTITION BY created_machine_id ORDER BY created_at)
)
SELECT *, sum(is_first::INT) OVER (PARTITION BY machine_id ORDER BY created_at) AS burst
FROM marked
