-- with: run_rows
SELECT shard_id, item_id, high_water FROM run_rows
WHERE mode = 'incremental'
  AND (modified_at = high_water OR pdf_modified_at = high_water)
  AND NOT coalesce(modified_at > high_water, false) AND NOT coalesce(pdf_modified_at > high_water, false)
