WITH d AS (
  SELECT *, CAST(floor((epoch_us(logged_at) - epoch_us(deleted_at)) / 1000000.0) AS BIGINT) AS delay_s
  FROM (SELECT DISTINCT * FROM delete_log)
)
SELECT shard_id, count(*) AS n, max(delay_s) AS max_delay_s,
       CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_s) AS BIGINT) AS median_delay_s,
       count(*) FILTER (WHERE delay_s > 86400) AS n_over_1d,
       (SELECT count(*) FROM (SELECT item_id FROM d d2 WHERE d2.shard_id = d.shard_id GROUP BY item_id HAVING count(*) > 1)) AS n_repeated_items
FROM d GROUP BY shard_id
