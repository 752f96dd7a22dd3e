-- Latest deletion, first log time and log rows per item.
SELECT shard_id, item_id, max(deleted_at) AS deleted_at, min(logged_at) AS first_logged_at, count(*) AS n_rows
FROM delete_log
GROUP BY 1, 2
