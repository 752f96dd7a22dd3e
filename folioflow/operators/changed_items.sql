-- with: run_marks
SELECT DISTINCT i.shard_id, i.item_id
FROM library_items i JOIN run_marks m ON m.shard_id = i.shard_id AND m.mode = 'incremental'
WHERE i.modified_at >= m.high_water
