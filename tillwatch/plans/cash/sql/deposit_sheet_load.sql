WITH typed AS (
    SELECT *,
           try_strptime(regexp_extract(settle_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'),
                        '%m/%d/%Y')::DATE AS day,
           TRY_CAST(regexp_extract(rtrim(replace(ltrim(amount, '$- '), ',', ''), ' '),
                                   '^[0-9]{1,16}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS number
    FROM deposit_sheet
)
SELECT row_id, sheet, nullif(regexp_extract(terminal, 'BT[^\n]{6}'), '') AS terminal,
       day AS settle_date, number AS amount, replace(notes, 'mislabeled ', '') AS notes,
       CASE WHEN typed.settle_date = 'Settle Date' THEN 'header'
            WHEN concat(typed.terminal, location, typed.settle_date, revenue_date, typed.amount,
                        typed.notes, hundreds, fifties, twenties, tens, fives, extra_notes, bag,
                        blank_1, blank_2, provisional) = '' THEN 'blank'
            WHEN day IS NULL THEN 'bad_date'
            WHEN number IS NULL THEN 'bad_amount'
            WHEN provisional LIKE 'P%' THEN 'provisional'
            WHEN regexp_matches(typed.notes, '^(J|j|BD|-)') THEN 'excluded_note'
            ELSE 'ok' END AS outcome
FROM typed
