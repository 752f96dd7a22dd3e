-- The chosen stored PDF of each parent: newest own time (NULL last), then highest attachment ID.
SELECT shard_id, item_id, attachment_id, storage_hash, t AS attachment_modified_at, n_pdfs
FROM (
  SELECT *, row_number() OVER (PARTITION BY shard_id, item_id ORDER BY t DESC NULLS LAST, attachment_id DESC) AS rn,
            count(*) OVER (PARTITION BY shard_id, item_id) AS n_pdfs
  FROM (
    SELECT a.shard_id, a.source_item_id AS item_id, a.item_id AS attachment_id, a.storage_hash,
           (SELECT max(i.modified_at) FROM library_items i WHERE i.shard_id = a.shard_id AND i.item_id = a.item_id) AS t
    FROM item_attachments a
    WHERE a.mime_type = 'application/pdf' AND a.storage_hash IS NOT NULL AND a.source_item_id IS NOT NULL
  )
) WHERE rn = 1
