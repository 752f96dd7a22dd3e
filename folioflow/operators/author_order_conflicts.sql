SELECT shard_id, item_id, order_index, count(*) AS n_links, list_sort(list(creator_id)) AS creator_ids
FROM (SELECT DISTINCT * FROM item_creators)
GROUP BY shard_id, item_id, order_index HAVING count(*) >= 2
