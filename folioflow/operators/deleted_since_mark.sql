-- with: run_marks
WITH latest AS (SELECT shard_id, item_id, max(deleted_at) AS deleted_at, count(*) AS n_log_rows FROM delete_log GROUP BY shard_id, item_id)
SELECT d.shard_id, d.item_id, d.deleted_at, d.n_log_rows,
       EXISTS (SELECT 1 FROM library_items i WHERE i.shard_id = d.shard_id AND i.item_id = d.item_id) AS still_listed
FROM latest d JOIN run_marks m ON m.shard_id = d.shard_id
WHERE d.deleted_at >= m.high_water
  AND NOT EXISTS (SELECT 1 FROM library_items i WHERE i.shard_id = d.shard_id AND i.item_id = d.item_id AND i.modified_at > d.deleted_at)
