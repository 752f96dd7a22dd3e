-- with: document_rows
SELECT d.shard_id, d.item_id, d.title, d.authors, d.abstract, d.year, d.identifiers, d.hash, d.authors_at_cap,
       greatest(d.modified_at, d.pdf_modified_at) AS last_change
FROM document_rows d
WHERE NOT EXISTS (
  SELECT 1 FROM delete_log x WHERE x.shard_id = d.shard_id AND x.item_id = d.item_id
    AND (d.modified_at IS NULL OR d.modified_at <= x.deleted_at))
