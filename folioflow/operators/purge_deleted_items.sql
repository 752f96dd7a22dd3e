WITH latest AS (SELECT shard_id, item_id, max(deleted_at) AS deleted_at FROM delete_log GROUP BY shard_id, item_id),
gone AS (
  SELECT shard_id, item_id FROM latest d WHERE NOT EXISTS (
    SELECT 1 FROM library_items i WHERE i.shard_id = d.shard_id AND i.item_id = d.item_id AND i.modified_at > d.deleted_at)
),
held AS (
  SELECT 'library_items' AS table_name, shard_id, item_id FROM library_items
  UNION ALL SELECT 'item_fields', shard_id, item_id FROM item_fields
  UNION ALL SELECT 'item_creators', shard_id, item_id FROM item_creators
  UNION ALL SELECT 'item_attachments', shard_id, item_id FROM item_attachments
)
SELECT h.table_name, h.shard_id, count(*) AS n_rows, count(g.item_id) AS n_purged, count(DISTINCT g.item_id) AS n_items
FROM held h LEFT JOIN gone g ON g.shard_id = h.shard_id AND g.item_id = h.item_id
GROUP BY h.table_name, h.shard_id
