WITH firsts AS (SELECT shard_id, item_id, min(order_index) AS first_index FROM item_creators GROUP BY shard_id, item_id),
recs AS (SELECT DISTINCT shard_id, item_id FROM library_items WHERE item_type_id IS NOT NULL AND item_type_id NOT IN (1, 14)),
per AS (
  SELECT l.shard_id, l.creator_id, count(DISTINCT l.item_id) AS n_items,
         count(DISTINCT l.item_id) FILTER (WHERE r.item_id IS NOT NULL) AS n_records,
         count(DISTINCT l.item_id) FILTER (WHERE l.order_index = f.first_index) AS n_first
  FROM item_creators l JOIN firsts f ON f.shard_id = l.shard_id AND f.item_id = l.item_id
  LEFT JOIN recs r ON r.shard_id = l.shard_id AND r.item_id = l.item_id
  GROUP BY l.shard_id, l.creator_id
)
SELECT c.shard_id, c.creator_id, c.first_name, c.last_name, coalesce(p.n_items, 0) AS n_items,
       coalesce(p.n_records, 0) AS n_records, coalesce(p.n_first, 0) AS n_first
FROM creators c LEFT JOIN per p ON p.shard_id = c.shard_id AND p.creator_id = c.creator_id
