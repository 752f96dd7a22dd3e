-- with: run_marks
WITH logged AS (
  SELECT d.shard_id, d.item_id, max(d.deleted_at) AS deleted_at, any_value(m.mode) AS mode,
         bool_or(m.mode = 'full' OR d.deleted_at >= m.high_water OR d.logged_at >= m.high_water) AS due
  FROM delete_log d JOIN run_marks m ON m.shard_id = d.shard_id
  GROUP BY d.shard_id, d.item_id
)
SELECT shard_id, item_id, deleted_at, mode FROM logged l
WHERE due AND NOT EXISTS (
  SELECT 1 FROM library_items i WHERE i.shard_id = l.shard_id AND i.item_id = l.item_id AND i.modified_at > l.deleted_at)
