-- with: document_rows, run_marks, changed_keys
-- Documents of a scheduled run with their shard's mark and mode.
SELECT d.*, m.high_water, m.mode
FROM document_rows d JOIN run_marks m ON m.shard_id = d.shard_id
WHERE m.mode = 'full'
   OR EXISTS (SELECT 1 FROM changed_keys k WHERE k.shard_id = d.shard_id AND k.item_id = d.item_id)
