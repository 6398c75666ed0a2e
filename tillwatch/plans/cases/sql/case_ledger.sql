WITH anchored AS (
    SELECT *, first_value(updated_at) OVER (PARTITION BY case_id ORDER BY seq) AS anchor
    FROM {{case_transactions}}
)
SELECT case_id, txn_id, machine_no, txn_time::DATE AS txn_date,
       CASE txn_type WHEN 0 THEN 'Buy' WHEN 1 THEN 'Sell' WHEN 2 THEN 'Withdraw'
            ELSE txn_type::VARCHAR END AS txn_type,
       cash::VARCHAR || ' ' || currency AS cash_label, wallet, public_id, coin,
       coalesce(sum(cash) FILTER (WHERE anchored.txn_type = 0) OVER whole, 0) AS total_bought,
       coalesce(sum(cash) FILTER (WHERE anchored.txn_type = 2) OVER whole, 0) AS total_withdrawn,
       coalesce(sum(cash) FILTER (WHERE anchored.txn_type IS DISTINCT FROM 1) OVER whole, 0)
           AS grand_total,
       coalesce(sum(cash) FILTER (WHERE anchored.txn_type IS DISTINCT FROM 1
                                    AND txn_time::DATE >= anchor - INTERVAL 31 DAY) OVER whole, 0)
           AS recent_cash,
       count(DISTINCT wallet) OVER whole + max((wallet IS NULL)::INT) OVER whole AS n_wallets
FROM anchored
WINDOW whole AS (PARTITION BY case_id)
