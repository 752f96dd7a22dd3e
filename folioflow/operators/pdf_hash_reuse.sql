WITH p AS (
  SELECT * FROM item_attachments
  WHERE mime_type = 'application/pdf' AND storage_hash IS NOT NULL AND storage_hash <> ''
)
SELECT storage_hash, count(DISTINCT (shard_id, item_id)) AS n_attachments,
       count(DISTINCT CASE WHEN source_item_id IS NOT NULL THEN (shard_id, source_item_id) END) AS n_parents,
       count(DISTINCT shard_id) AS n_shards
FROM p GROUP BY storage_hash HAVING count(DISTINCT (shard_id, item_id)) >= 2
