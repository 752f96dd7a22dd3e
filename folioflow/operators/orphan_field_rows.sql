SELECT DISTINCT f.shard_id, f.item_id, f.field_id, f.value,
       EXISTS (SELECT 1 FROM delete_log d WHERE d.shard_id = f.shard_id AND d.item_id = f.item_id) AS logged_deleted
FROM item_fields f
WHERE NOT EXISTS (SELECT 1 FROM library_items i WHERE i.shard_id = f.shard_id AND i.item_id = f.item_id)
