-- Deletions and distinct deleted items per shard and hour of deletion, on-time rows only.
SELECT shard_id, date_trunc('hour', deleted_at) AS window_start,
       count(*) AS n_deletions, count(DISTINCT item_id) AS n_items
FROM delete_log
WHERE NOT (logged_at > deleted_at + INTERVAL 172800 SECOND)
GROUP BY 1, 2
