WITH cells AS (
    SELECT row_id, unnest([100, 50, 20, 10, 5]) AS worth,
           trim(unnest([hundreds, fifties, twenties, tens, fives]), ' ') AS cell
    FROM deposit_sheet
),
counts AS (
    SELECT row_id,
           CASE WHEN bool_and(regexp_full_match(cell, '[0-9]{1,9}'))
                THEN sum(worth * TRY_CAST(cell AS INT)::BIGINT)::DECIMAL(38, 2) END AS counted
    FROM cells
    WHERE cell <> ''
    GROUP BY row_id
)
SELECT row_id, settle_date, amount, counted, amount - counted AS difference,
       CASE WHEN counted IS NULL THEN 'unreadable'
            WHEN amount > counted THEN 'over'
            ELSE 'under' END AS problem
FROM {{deposit_sheet_load}} JOIN counts USING (row_id)
WHERE outcome = 'ok' AND counted IS DISTINCT FROM amount
