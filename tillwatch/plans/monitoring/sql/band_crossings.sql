WITH running AS (
    SELECT public_id, txn_id, txn_time, sum(cash) OVER history AS running_cash,
           (txn_time::DATE - (min(txn_time) OVER history)::DATE)::INT AS days_since_first
    FROM txns JOIN accounts USING (account_pk)
    WINDOW history AS (PARTITION BY account_pk ORDER BY txn_time, txn_id)
)
SELECT public_id, band, txn_id, txn_time, running_cash, days_since_first
FROM running JOIN generate_series(100000, 1000000, 100000) AS bands(band) ON running_cash >= band
QUALIFY row_number() OVER (PARTITION BY public_id, band ORDER BY txn_time, txn_id) = 1
