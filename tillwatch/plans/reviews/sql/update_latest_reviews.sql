SELECT public_id, month AS review_month, row_id, rejected = 'Yes' AS is_rejected, reason, department
FROM {{dated_decisions}} SEMI JOIN accounts USING (public_id)
QUALIFY row_number() OVER (PARTITION BY public_id ORDER BY month DESC, row_id DESC) = 1
