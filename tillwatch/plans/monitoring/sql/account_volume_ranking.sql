SELECT row_number() OVER ranking AS position, public_id, total_cash,
       sum(total_cash) OVER ranking AS running_cash,
       running_cash::DOUBLE / nullif(sum(total_cash) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT public_id, sum(cash) AS total_cash
    FROM txns JOIN accounts USING (account_pk)
    WHERE cash IS NOT NULL
    GROUP BY public_id
)
WINDOW ranking AS (ORDER BY total_cash, public_id)
