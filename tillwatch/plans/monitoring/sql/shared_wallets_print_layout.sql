SELECT row_number() OVER (ORDER BY wallet, public_id) AS position,
       CASE WHEN public_id = min(public_id) OVER (PARTITION BY wallet) THEN wallet END
           AS shown_wallet,
       public_id, city, state, cash_sent
FROM {{shared_wallets}}
