WITH texts AS (
    SELECT doc_id, regexp_extract_all(body, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {{lowered_texts}}
), places AS (
    SELECT doc_id, place - 1 AS place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three,
           CASE WHEN three = 'cc by nc' THEN 'cc-by-nc'
                WHEN three = 'under the mit' AND lead(word, 3) OVER onward = 'license' THEN 'mit'
                WHEN three = 'apache license version' AND lead(word, 3) OVER onward = '2'
                    THEN 'apache-2'
           END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
