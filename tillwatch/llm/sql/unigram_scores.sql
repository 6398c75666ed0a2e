-- The table held_out_ids lists the documents that are not learned from.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
           unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM {{lowered_texts}}
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
