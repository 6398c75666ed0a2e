WITH candidates AS (
    SELECT DISTINCT machine_no, public_id, created_at
    FROM txns JOIN accounts USING (account_pk) JOIN machines USING (machine_id)
    WHERE txn_time < '2024-01-11' AND enhanced IS NULL
      AND created_at >= '2023-12-01' AND created_at < '2024-01-01'
)
SELECT c.machine_no, c.public_id, c.created_at
FROM candidates AS c JOIN candidates AS other USING (machine_no)
GROUP BY c.machine_no, c.public_id, c.created_at
HAVING count(*) >= 3
   AND bool_or(other.public_id <> c.public_id
               AND abs(epoch_us(other.created_at) - epoch_us(c.created_at)) < 3600000000)
