WITH RECURSIVE uses AS {{shared_wallet_uses}},
links AS (
    SELECT DISTINCT one.account_pk AS a, other.account_pk AS b
    FROM uses AS one JOIN uses AS other USING (wallet)
),
reach(account_pk, origin) AS (
    SELECT account_pk, account_pk FROM uses
    UNION
    SELECT b, origin FROM reach JOIN links ON a = account_pk WHERE origin < b
),
members AS (SELECT account_pk, min(origin) AS ring_id FROM reach GROUP BY account_pk)
SELECT account_pk, ring_id, n_accounts, n_wallets, ring_cash
FROM members
JOIN (
    SELECT ring_id, count(DISTINCT account_pk) AS n_accounts, count(DISTINCT wallet) AS n_wallets,
           coalesce(sum(cash), 0) AS ring_cash
    FROM members JOIN uses USING (account_pk)
    GROUP BY ring_id
) USING (ring_id)
