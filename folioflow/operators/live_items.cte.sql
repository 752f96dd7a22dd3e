-- Distinct item rows of live shards whose type can become a document.
SELECT DISTINCT i.shard_id, i.item_id, i.item_type_id, i.modified_at
FROM library_items i
WHERE i.shard_id IN (SELECT shard_id FROM shard_catalog WHERE state = 'up')
  AND i.item_type_id IS NOT NULL AND i.item_type_id NOT IN (1, 14)
