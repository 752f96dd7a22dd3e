SELECT DISTINCT l.shard_id, l.item_id, l.creator_id, l.creator_type_id, l.order_index
FROM item_creators l
WHERE NOT EXISTS (SELECT 1 FROM creators c WHERE c.shard_id = l.shard_id AND c.creator_id = l.creator_id)
