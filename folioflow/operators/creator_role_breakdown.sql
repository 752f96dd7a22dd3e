SELECT l.shard_id, l.creator_type_id, count(*) AS n_links, count(DISTINCT l.item_id) AS n_items,
       count(*) FILTER (WHERE c.creator_id IS NULL) AS n_dangling,
       count(*) FILTER (WHERE c.creator_id IS NOT NULL AND (c.first_name IS NULL OR c.last_name IS NULL)) AS n_unusable
FROM (SELECT DISTINCT * FROM item_creators) l
LEFT JOIN (SELECT DISTINCT * FROM creators) c ON c.shard_id = l.shard_id AND c.creator_id = l.creator_id
GROUP BY l.shard_id, l.creator_type_id
