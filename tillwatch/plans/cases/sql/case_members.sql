SELECT *
FROM (SELECT case_id, public_id, min(seq) AS seq FROM case_requests GROUP BY case_id, public_id)
JOIN accounts USING (public_id)
