SELECT row_id, d.terminal, s.settle_date, d.amount, d.notes,
       hundreds, fifties, twenties, tens, fives, collection_id,
       CASE WHEN d.notes = '?' THEN 'Part of a Later Week''s Report' ELSE record END AS record,
       CASE WHEN d.notes LIKE 'over%' OR d.notes LIKE 'under%' THEN 'Double Check' ELSE '' END
           AS matching_notes
FROM deposit_sheet AS s
JOIN {{deposit_sheet_load}} AS d USING (row_id)
LEFT JOIN {{collection_records}} ON total = d.amount AND machine_no = d.notes
WHERE s.settle_date IN ('01/08/2024', '01/09/2024', '01/10/2024', '01/11/2024', '01/12/2024')
  AND provisional NOT LIKE 'P%' AND NOT regexp_matches(s.notes, '^(J|j|BD|-)')
