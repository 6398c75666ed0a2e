WITH pieces AS (
    SELECT collection_id, unnest(regexp_extract_all(summary, '[a-z_]+ = \{[^{}]*\}')) AS piece
    FROM collections
),
entries AS (
    SELECT collection_id, split_part(piece, ' ', 1) AS compartment,
           trim(unnest(string_split(regexp_extract(piece, '\{([^{}]*)\}', 1), ',')), ' ') AS entry
    FROM pieces
)
SELECT collection_id, compartment, split_part(entry, '=', 1)::INT AS denomination,
       sum(split_part(entry, '=', 2)::BIGINT)::BIGINT AS n_notes,
       (denomination * n_notes)::DECIMAL(38, 2) AS cash
FROM entries
WHERE regexp_full_match(entry, '[0-9]{1,6}=[0-9]{1,9}')
GROUP BY collection_id, compartment, denomination
