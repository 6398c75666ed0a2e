WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY txn_date DESC, txn_id DESC) AS place
    FROM {{case_ledger}}
)
SELECT case_id, place AS position, txn_id, strftime(txn_date, '%m/%d/%Y') AS date_text,
       CASE WHEN place = min(place) OVER (PARTITION BY case_id, coin) THEN coin END AS shown_coin,
       CASE WHEN place = 1 THEN total_bought END AS total_bought,
       CASE WHEN place = 1 THEN total_withdrawn END AS total_withdrawn,
       CASE WHEN place = 1 THEN grand_total END AS grand_total,
       CASE WHEN place = 1 THEN recent_cash END AS recent_cash,
       CASE WHEN place = 1 THEN n_wallets END AS n_wallets
FROM numbered
