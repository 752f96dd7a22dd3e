-- with: document_rows
SELECT item_type_id, year, count(*) AS n_docs, count(DISTINCT shard_id) AS n_shards
FROM document_rows GROUP BY item_type_id, year
