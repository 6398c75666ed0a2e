WITH paid AS (SELECT * FROM {{case_transactions}} WHERE wallet IS NOT NULL)
SELECT case_id, wallet, coalesce(sum(cash), 0) AS cash, false AS is_total
FROM paid GROUP BY case_id, wallet
UNION ALL
SELECT case_id, 'All', coalesce(sum(cash), 0), true FROM paid GROUP BY case_id
