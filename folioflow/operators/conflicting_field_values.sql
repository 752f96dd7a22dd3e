SELECT shard_id, item_id, field_id, count(DISTINCT value) AS n_values, count(*) AS n_rows, max(value) AS chosen
FROM item_fields GROUP BY shard_id, item_id, field_id HAVING count(DISTINCT value) >= 2
