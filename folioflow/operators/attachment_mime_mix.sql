SELECT shard_id, mime_type, count(*) AS n,
       count(*) FILTER (WHERE storage_hash IS NOT NULL AND storage_hash <> '') AS n_with_hash,
       count(*) FILTER (WHERE storage_hash = '') AS n_empty_hash,
       count(*) FILTER (WHERE source_item_id IS NULL) AS n_no_parent,
       coalesce(mime_type = 'application/pdf', false) AS counts_as_pdf
FROM item_attachments GROUP BY shard_id, mime_type
