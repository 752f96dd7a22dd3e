SELECT * FROM (
  SELECT a.shard_id, a.item_id, a.source_item_id,
         a.source_item_id IS NULL AS no_parent,
         a.source_item_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM library_items i WHERE i.shard_id = a.shard_id AND i.item_id = a.source_item_id) AS missing_parent,
         NOT EXISTS (SELECT 1 FROM library_items i WHERE i.shard_id = a.shard_id AND i.item_id = a.item_id) AS no_item_row
  FROM item_attachments a
) WHERE no_parent OR missing_parent OR no_item_row
