SELECT wallet, source, n_accounts, own_volume, count(*) AS n_lines,
       coalesce(sum(amount), 0) AS competitor_volume
FROM (
    SELECT wallet, count(DISTINCT account_pk) AS n_accounts, coalesce(sum(crypto), 0) AS own_volume
    FROM {{coin_payouts}}
    WHERE coin = 'BTC' AND wallet NOT IN ('', 'HOUSE', 'VAULT')
    GROUP BY wallet
)
JOIN competitor_export ON sent_to = wallet
GROUP BY wallet, source, n_accounts, own_volume
