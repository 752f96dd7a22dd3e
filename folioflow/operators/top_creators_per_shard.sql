WITH counts AS (
  SELECT c.shard_id, c.creator_id, c.first_name, c.last_name,
         (SELECT count(DISTINCT l.item_id) FROM item_creators l WHERE l.shard_id = c.shard_id AND l.creator_id = c.creator_id) AS n_items
  FROM creators c
)
SELECT shard_id, CAST(rank AS INT) AS rank, creator_id, first_name, last_name, n_items FROM (
  SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY n_items DESC, creator_id) AS rank
  FROM counts WHERE n_items > 0
) WHERE rank <= 10
