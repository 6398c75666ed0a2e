SELECT source, line_no, transaction_id, received_from, total_amount, n_lines, n_recipients,
       line_amount, total_amount - line_amount AS unexplained,
       transaction_id IS NOT NULL
           AND line_no > min(line_no) OVER (PARTITION BY source, transaction_id) AS is_repeat
FROM (
    SELECT source, first_line AS line_no, count(*) AS n_lines,
           count(DISTINCT sent_to) AS n_recipients, coalesce(sum(amount), 0) AS line_amount
    FROM {{transfer_lines}}
    GROUP BY source, first_line
)
JOIN competitor_export USING (source, line_no)
