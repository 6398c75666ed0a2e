SELECT wallet, account_pk, sum(cash) AS cash
FROM {{customer_wallet_txns}}
GROUP BY wallet, account_pk
QUALIFY count(*) OVER (PARTITION BY wallet) >= 2
