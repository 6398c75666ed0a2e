SELECT account_pk, wallet, cash
FROM txns SEMI JOIN accounts USING (account_pk)
WHERE wallet NOT IN ('', 'HOUSE', 'VAULT')
