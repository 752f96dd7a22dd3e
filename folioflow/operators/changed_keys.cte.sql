-- with: run_marks
-- Items changed at or after the mark, directly or through any stored PDF, on incremental shards.
SELECT DISTINCT i.shard_id, i.item_id
FROM library_items i JOIN run_marks m ON m.shard_id = i.shard_id AND m.mode = 'incremental'
WHERE i.modified_at >= m.high_water
UNION
SELECT DISTINCT a.shard_id, a.source_item_id
FROM item_attachments a
JOIN library_items i ON i.shard_id = a.shard_id AND i.item_id = a.item_id
JOIN run_marks m ON m.shard_id = a.shard_id AND m.mode = 'incremental'
WHERE a.mime_type = 'application/pdf' AND a.storage_hash IS NOT NULL AND a.source_item_id IS NOT NULL
  AND i.modified_at >= m.high_water
