SELECT wallet, public_id, a.city, a.state,
       sum(cash) FILTER (WHERE site_id IN (SELECT site_id FROM sites)) AS cash_sent
FROM txns JOIN accounts AS a USING (account_pk)
WHERE txn_time >= '2023-12-01' AND txn_time < '2024-01-01' AND wallet NOT IN ('HOUSE', 'VAULT')
GROUP BY wallet, public_id, a.city, a.state
QUALIFY count(*) OVER (PARTITION BY wallet) >= 2
