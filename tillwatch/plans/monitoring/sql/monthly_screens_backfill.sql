WITH dates AS (
    SELECT day::DATE AS report_date, date_trunc('month', day) AS this_month,
           date_trunc('month', day) - INTERVAL 1 MONTH AS last_month
    FROM generate_series(DATE '2021-01-10', DATE '2024-01-10', INTERVAL 1 MONTH) AS days(day)
),
seen AS (
    SELECT * FROM txns JOIN accounts USING (account_pk) JOIN dates ON txn_time::DATE <= report_date
),
candidates AS (
    SELECT DISTINCT report_date, machine_no, public_id, created_at
    FROM seen JOIN machines USING (machine_id)
    WHERE enhanced IS NULL AND date_trunc('month', created_at) = last_month
),
listed AS (
    SELECT report_date, 'stacked_accounts' AS report, c.public_id
    FROM candidates AS c JOIN candidates AS other USING (report_date, machine_no)
    GROUP BY report_date, machine_no, c.public_id
    HAVING count(*) >= 3
       AND bool_or(other.public_id <> c.public_id
                   AND abs(epoch_us(other.created_at) - epoch_us(c.created_at)) < 3600000000)
    UNION ALL
    SELECT report_date, 'shared_wallets', public_id
    FROM seen
    WHERE date_trunc('month', txn_time) = last_month AND wallet NOT IN ('HOUSE', 'VAULT')
    GROUP BY report_date, wallet, public_id
    QUALIFY count(*) OVER (PARTITION BY report_date, wallet) >= 2
    UNION ALL
    SELECT report_date, 'high_volume_customers', public_id
    FROM seen
    GROUP BY report_date, this_month, public_id
    HAVING sum(cash) >= 100000 AND max(txn_time) >= this_month
)
SELECT report_date, report, count(public_id) AS n_rows, count(DISTINCT public_id) AS n_accounts
FROM (
    SELECT report_date,
           unnest(['stacked_accounts', 'shared_wallets', 'high_volume_customers']) AS report
    FROM dates
)
LEFT JOIN listed USING (report_date, report)
GROUP BY report_date, report
