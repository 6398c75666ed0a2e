WITH copies AS (
    SELECT row_id, min(row_id) OVER alike AS original_row_id, count(*) OVER alike AS n_copies
    FROM deposit_sheet
    WINDOW alike AS (
        PARTITION BY terminal, location, settle_date, revenue_date, amount, notes, hundreds,
                     fifties, twenties, tens, fives, extra_notes, bag, blank_1, blank_2, provisional
    )
)
SELECT row_id, sheet, original_row_id, n_copies, terminal, settle_date, amount, notes
FROM copies JOIN {{deposit_sheet_load}} USING (row_id)
WHERE row_id > original_row_id AND outcome = 'ok'
