WITH payouts AS (
    SELECT day, crypto FROM {{coin_payouts}}
    WHERE coin = 'BTC' AND txn_time::DATE BETWEEN '2021-01-01' AND '2024-01-10'
)
SELECT day, coalesce(sum(crypto), 0) AS volume
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM payouts)
LEFT JOIN payouts USING (day)
GROUP BY day
