WITH daily AS (
  SELECT shard_id, CAST(modified_at AS DATE) AS day, count(DISTINCT item_id) AS n_changed
  FROM library_items WHERE modified_at IS NOT NULL GROUP BY shard_id, CAST(modified_at AS DATE)
)
SELECT shard_id, day, n_changed,
       sum(n_changed) OVER (PARTITION BY shard_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS n_7d,
       sum(n_changed) OVER (PARTITION BY shard_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS n_cumulative
FROM daily
