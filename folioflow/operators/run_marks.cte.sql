-- Each live shard's starting mark and mode.
SELECT s.shard_id,
       coalesce(c.high_water, TIMESTAMP '1970-01-01 00:00:00') AS high_water,
       CASE WHEN coalesce(c.high_water, TIMESTAMP '1970-01-01 00:00:00') > TIMESTAMP '1970-01-01 00:00:00'
            THEN 'incremental' ELSE 'full' END AS mode
FROM (SELECT DISTINCT shard_id FROM shard_catalog WHERE state = 'up') s
LEFT JOIN checkpoints c ON c.shard_id = s.shard_id
