WITH members AS {{burst_members}},
common AS (
    SELECT machine_id, burst, wallet
    FROM members JOIN (SELECT account_pk, wallet FROM txns) USING (account_pk)
    WHERE wallet NOT IN ('', 'HOUSE', 'VAULT')
    GROUP BY machine_id, burst, wallet
    HAVING count(DISTINCT account_pk) >= 2
)
SELECT m.machine_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(DISTINCT account_pk) AS n_accounts, coalesce(sum(cash), 0) AS total_cash,
       (SELECT count(*) FROM common AS c WHERE c.machine_id = m.machine_id AND c.burst = m.burst)
           AS n_common_wallets
FROM members AS m LEFT JOIN txns USING (account_pk)
GROUP BY m.machine_id, m.burst
HAVING n_accounts >= 2
