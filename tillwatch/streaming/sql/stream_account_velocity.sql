SELECT account_pk, window_start, sum(cash) AS total_cash, count(*) AS n_txns,
       max(cash) AS largest_cash
FROM (
    SELECT account_pk, cash,
           time_bucket(INTERVAL 6 HOUR, txn_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM txns
    WHERE status = 1 AND cash > 0 AND account_pk IS NOT NULL AND txn_type IS DISTINCT FROM 1
)
GROUP BY account_pk, window_start
HAVING total_cash > 10000
