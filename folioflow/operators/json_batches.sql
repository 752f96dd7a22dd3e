-- with: document_rows
WITH ranked AS (
  SELECT shard_id, item_id, CAST((row_number() OVER (PARTITION BY shard_id ORDER BY item_id) - 1) // 100 AS INT) AS batch_no,
         json_merge_patch('{}', to_json({'title': title, 'authors': authors, 'abstract': abstract, 'year': year,
                                         'identifiers': identifiers, 'hash': hash})) AS doc
  FROM document_rows
)
SELECT shard_id, batch_no, CAST(count(*) AS INT) AS n_docs, min(item_id) AS first_item_id, max(item_id) AS last_item_id,
       '[' || string_agg(doc, ',' ORDER BY item_id) || ']' AS body
FROM ranked GROUP BY shard_id, batch_no
