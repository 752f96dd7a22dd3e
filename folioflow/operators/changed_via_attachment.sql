-- with: run_marks
SELECT DISTINCT a.shard_id, a.source_item_id AS item_id
FROM item_attachments a
JOIN library_items i ON i.shard_id = a.shard_id AND i.item_id = a.item_id
JOIN run_marks m ON m.shard_id = a.shard_id AND m.mode = 'incremental'
WHERE a.mime_type = 'application/pdf' AND a.storage_hash IS NOT NULL AND a.source_item_id IS NOT NULL
  AND i.modified_at >= m.high_water
