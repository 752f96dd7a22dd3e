WITH items AS (SELECT DISTINCT * FROM library_items),
counts AS (
  SELECT s.shard_id, s.state,
    (SELECT count(*) FROM items i WHERE i.shard_id = s.shard_id) AS n_items,
    (SELECT count(*) FROM items i WHERE i.shard_id = s.shard_id AND i.item_type_id IS NOT NULL AND i.item_type_id NOT IN (1, 14)) AS n_records,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM item_fields) f WHERE f.shard_id = s.shard_id) AS n_field_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM creators) c WHERE c.shard_id = s.shard_id) AS n_creators,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM item_creators) l WHERE l.shard_id = s.shard_id) AS n_links,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM item_attachments) a WHERE a.shard_id = s.shard_id) AS n_attachments
  FROM shard_catalog s
)
SELECT *, n_items / sum(n_items) OVER () AS share_of_items FROM counts
