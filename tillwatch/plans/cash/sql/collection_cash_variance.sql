WITH emptyings AS (
    SELECT machine_id, collected_at,
           lag(collected_at) OVER (PARTITION BY machine_id ORDER BY collected_at) AS previous_at,
           sum(total) AS collected
    FROM (SELECT DISTINCT machine_id, collected_at, total, summary FROM collections)
    WHERE machine_id IS NOT NULL
    GROUP BY machine_id, collected_at
)
SELECT e.machine_id, collected_at, previous_at, collected, count(txn_id) AS n_buys,
       coalesce(sum(cash), 0) AS expected, collected - expected AS difference
FROM emptyings AS e
LEFT JOIN (SELECT * FROM txns WHERE txn_type = 0 AND status = 1) AS t
       ON t.machine_id = e.machine_id AND txn_time <= collected_at
      AND txn_time > coalesce(previous_at, '-infinity')
GROUP BY e.machine_id, collected_at, previous_at, collected
