WITH spending AS (
    SELECT public_id, txn_time::DATE AS day, cash, machine_id
    FROM txns JOIN accounts USING (account_pk)
    WHERE cash IS NOT NULL AND txn_type IS DISTINCT FROM 1
)
SELECT public_id, peak_date, sum(cash) AS peak_cash, count(*) AS n_txns,
       count(DISTINCT machine_id) AS n_machines
FROM (SELECT DISTINCT public_id, day AS peak_date FROM spending) JOIN spending USING (public_id)
WHERE peak_date - day BETWEEN 0 AND 30
GROUP BY public_id, peak_date
QUALIFY row_number() OVER (PARTITION BY public_id ORDER BY peak_cash DESC, peak_date) = 1
