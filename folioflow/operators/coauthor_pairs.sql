WITH l AS (
  SELECT DISTINCT l.shard_id, l.item_id, l.creator_id FROM item_creators l
  WHERE EXISTS (SELECT 1 FROM creators c WHERE c.shard_id = l.shard_id AND c.creator_id = l.creator_id)
)
SELECT a.shard_id, a.creator_id AS creator_a, b.creator_id AS creator_b, count(*) AS n_items
FROM l a JOIN l b ON a.shard_id = b.shard_id AND a.item_id = b.item_id AND a.creator_id < b.creator_id
GROUP BY a.shard_id, a.creator_id, b.creator_id
