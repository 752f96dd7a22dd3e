-- Rows, distinct rows, distinct rows of live shards and NULL-key rows per shard table and shard.
SELECT 'library_items' AS table_name, shard_id, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       CASE WHEN shard_id IN (SELECT shard_id FROM shard_catalog WHERE state = 'up') THEN count(*) ELSE 0 END AS n_live,
       coalesce(sum(CASE WHEN shard_id IS NULL OR item_id IS NULL THEN c END), 0)::BIGINT AS n_bad_key
FROM (SELECT shard_id, item_id, item_type_id, modified_at, count(*) AS c FROM library_items GROUP BY ALL) GROUP BY shard_id
UNION ALL
SELECT 'item_fields' AS table_name, shard_id, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       CASE WHEN shard_id IN (SELECT shard_id FROM shard_catalog WHERE state = 'up') THEN count(*) ELSE 0 END AS n_live,
       coalesce(sum(CASE WHEN shard_id IS NULL OR item_id IS NULL OR field_id IS NULL THEN c END), 0)::BIGINT AS n_bad_key
FROM (SELECT shard_id, item_id, field_id, value, count(*) AS c FROM item_fields GROUP BY ALL) GROUP BY shard_id
UNION ALL
SELECT 'creators' AS table_name, shard_id, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       CASE WHEN shard_id IN (SELECT shard_id FROM shard_catalog WHERE state = 'up') THEN count(*) ELSE 0 END AS n_live,
       coalesce(sum(CASE WHEN shard_id IS NULL OR creator_id IS NULL THEN c END), 0)::BIGINT AS n_bad_key
FROM (SELECT shard_id, creator_id, first_name, last_name, count(*) AS c FROM creators GROUP BY ALL) GROUP BY shard_id
UNION ALL
SELECT 'item_creators' AS table_name, shard_id, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       CASE WHEN shard_id IN (SELECT shard_id FROM shard_catalog WHERE state = 'up') THEN count(*) ELSE 0 END AS n_live,
       coalesce(sum(CASE WHEN shard_id IS NULL OR item_id IS NULL OR creator_id IS NULL THEN c END), 0)::BIGINT AS n_bad_key
FROM (SELECT shard_id, item_id, creator_id, creator_type_id, order_index, count(*) AS c FROM item_creators GROUP BY ALL) GROUP BY shard_id
UNION ALL
SELECT 'item_attachments' AS table_name, shard_id, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       CASE WHEN shard_id IN (SELECT shard_id FROM shard_catalog WHERE state = 'up') THEN count(*) ELSE 0 END AS n_live,
       coalesce(sum(CASE WHEN shard_id IS NULL OR item_id IS NULL THEN c END), 0)::BIGINT AS n_bad_key
FROM (SELECT shard_id, item_id, source_item_id, mime_type, storage_hash, count(*) AS c FROM item_attachments GROUP BY ALL) GROUP BY shard_id
