SELECT day, coin, count(*) AS n_txns, coalesce(sum(crypto), 0) AS volume
FROM {{coin_payouts}}
WHERE coin IS NOT NULL AND txn_time >= '2021-01-01'
GROUP BY day, coin
