WITH members AS {{case_members}},
paid AS {{customer_wallet_txns}},
around AS (
    SELECT case_id, wallet, account_pk, cash, m.seq IS NOT NULL AS is_member
    FROM (SELECT DISTINCT case_id, wallet FROM members JOIN paid USING (account_pk))
    JOIN paid USING (wallet)
    LEFT JOIN members AS m USING (case_id, account_pk)
)
SELECT case_id, wallet,
       count(DISTINCT account_pk) FILTER (WHERE is_member) AS n_members,
       coalesce(sum(cash) FILTER (WHERE is_member), 0) AS member_cash,
       count(DISTINCT account_pk) FILTER (WHERE NOT is_member) AS n_outsiders,
       coalesce(sum(cash) FILTER (WHERE NOT is_member), 0) AS outsider_cash
FROM around
GROUP BY case_id, wallet
HAVING n_outsiders > 0
