WITH emptied AS (
    SELECT machine_id, machine_no,
           max(collected_at) FILTER (WHERE collected_at < '2024-01-11') AS last_collected_at
    FROM machines LEFT JOIN collections USING (machine_id)
    GROUP BY machine_id, machine_no
)
SELECT e.machine_id, machine_no, last_collected_at, count(txn_id) AS n_buys,
       coalesce(sum(cash), 0) AS cash_inside, min(txn_time) AS oldest_buy_at
FROM emptied AS e
LEFT JOIN (SELECT * FROM txns WHERE txn_type = 0 AND status = 1 AND txn_time < '2024-01-11') AS t
       ON t.machine_id = e.machine_id AND txn_time > coalesce(last_collected_at, '-infinity')
GROUP BY e.machine_id, machine_no, last_collected_at
