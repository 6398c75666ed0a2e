SELECT row_number() OVER (ORDER BY collected_at DESC, collection_id DESC) AS position, *
FROM {{collection_records}}
QUALIFY "position" <= 5000
