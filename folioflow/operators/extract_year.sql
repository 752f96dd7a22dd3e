-- with: field_pivot
SELECT shard_id, item_id, date, nullif(regexp_extract(date, '([0-9]{4})', 1), '') AS year
FROM field_pivot WHERE date IS NOT NULL
