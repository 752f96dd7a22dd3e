-- with: document_rows
SELECT CAST(3 - (grouping(shard_id) + grouping(item_type_id) + grouping(year)) AS INT) AS level,
       shard_id, item_type_id, year, count(*) AS n_docs, count(hash) AS n_with_pdf
FROM document_rows GROUP BY ROLLUP (shard_id, item_type_id, year)
