WITH sightings AS (
    SELECT *, site_id IS DISTINCT FROM
                  lag(site_id) OVER (PARTITION BY machine_id ORDER BY txn_time, txn_id) AS has_moved
    FROM txns JOIN sites USING (site_id)
    WHERE machine_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(has_moved::INT) OVER (PARTITION BY machine_id ORDER BY txn_time, txn_id) AS stay
    FROM sightings
)
SELECT machine_id, stay::BIGINT AS stay_no, site_id, city, state,
       min(txn_time) AS first_seen, max(txn_time) AS last_seen,
       lead(min(txn_time)) OVER (PARTITION BY machine_id ORDER BY stay) AS valid_until,
       count(*) AS n_txns
FROM numbered
GROUP BY machine_id, stay, site_id, city, state
