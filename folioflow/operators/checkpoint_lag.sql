SELECT s.shard_id, s.state, c.high_water, n.newest_change,
       CAST(floor((epoch_us(n.newest_change) - epoch_us(c.high_water)) / 1000000.0) AS BIGINT) AS lag_seconds,
       c.high_water > n.newest_change AS future_mark,
       (SELECT count(DISTINCT i.item_id) FROM library_items i
        WHERE i.shard_id = s.shard_id AND i.modified_at >= c.high_water) AS n_after_mark
FROM shard_catalog s
LEFT JOIN checkpoints c ON c.shard_id = s.shard_id
LEFT JOIN (SELECT shard_id, max(modified_at) AS newest_change FROM library_items GROUP BY shard_id) n ON n.shard_id = s.shard_id
