WITH typed AS (
    SELECT account_pk, 'phone' AS kind,
           regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '.{10}$') AS identifier
    FROM account_phones
    UNION
    SELECT account_pk, 'tax_id', regexp_extract(regexp_replace(tax_id, '[^0-9]', '', 'g'), '^.{9}$')
    FROM account_documents
    UNION
    SELECT account_pk, 'document', upper(regexp_replace(doc_number, '[^A-Za-z0-9]', '', 'g'))
    FROM account_documents
)
SELECT kind, identifier, account_pk, public_id
FROM typed JOIN accounts USING (account_pk)
WHERE trim(identifier, '0') <> ''
