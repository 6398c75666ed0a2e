SELECT case_id, seq, public_id, account_pk,
       CASE WHEN account_pk IS NULL THEN 'unknown'
            WHEN seq > min(seq) OVER (PARTITION BY case_id, public_id) THEN 'repeat'
            ELSE 'accepted' END AS outcome,
       CASE WHEN account_pk IS NULL THEN 0
            ELSE count(DISTINCT case_id) OVER (PARTITION BY public_id) - 1 END AS n_other_cases
FROM case_requests LEFT JOIN accounts USING (public_id)
