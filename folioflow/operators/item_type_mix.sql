SELECT shard_id, item_type_id, count(*) AS n_items, count(*) FILTER (WHERE modified_at IS NULL) AS n_no_time,
       max(modified_at) AS newest
FROM (SELECT DISTINCT * FROM library_items) GROUP BY shard_id, item_type_id
