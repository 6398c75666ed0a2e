WITH document AS (
    SELECT DISTINCT ON (account_pk) *
    FROM account_documents
    ORDER BY (coalesce(doc_number, '') = '')::INT + (doc_type IS NULL)::INT
                 + (birth_date IS NULL)::INT + (coalesce(tax_id, '') = '')::INT,
             doc_number, doc_type, birth_date, tax_id
),
best_phone AS (
    SELECT DISTINCT ON (account_pk)
           account_pk, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits
    FROM account_phones
    ORDER BY length(digits) DESC NULLS LAST, digits DESC
)
SELECT case_id, first_name, middle_name, last_name, public_id, digits AS phone,
       CASE WHEN doc_type IN (1, 3) THEN 'Driver''s license/State ID'
            WHEN doc_type = 2 THEN 'Passport'
            ELSE doc_type::VARCHAR END AS id_type,
       doc_number, strftime(birth_date, '%m/%d/%Y') AS birth_date, tax_id, street, city, state, zip
FROM {{case_members}}
LEFT JOIN document USING (account_pk)
LEFT JOIN best_phone USING (account_pk)
