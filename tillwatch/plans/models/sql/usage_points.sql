SELECT account_pk, ln(1 + count(*)) AS log_txns,
       ln(1 + greatest(coalesce(sum(cash), 0), 0)::DOUBLE) AS log_cash,
       ln(1 + count(DISTINCT wallet) FILTER (WHERE wallet NOT IN ('', 'HOUSE', 'VAULT')))
           AS log_wallets,
       ln(1 + count(DISTINCT machine_id)) AS log_machines
FROM txns SEMI JOIN accounts USING (account_pk)
GROUP BY account_pk
