-- with: live_items
WITH v AS (
  SELECT f.shard_id, f.item_id, f.field_id, max(f.value) AS value
  FROM item_fields f JOIN live_items i ON i.shard_id = f.shard_id AND i.item_id = f.item_id
  WHERE f.value IS NOT NULL AND f.value <> ''
  GROUP BY ALL
), rows_of_rules AS (
  SELECT a.field_id AS field_a, b.field_id AS field_b, c.field_id AS implied_field, a.value AS va, b.value AS vb, c.value AS vc, count(*) AS n
  FROM v a JOIN v b ON b.shard_id = a.shard_id AND b.item_id = a.item_id AND b.field_id >= a.field_id
  JOIN v c ON c.shard_id = a.shard_id AND c.item_id = a.item_id AND c.field_id NOT IN (a.field_id, b.field_id)
  GROUP BY ALL
), classes AS (
  SELECT field_a, field_b, implied_field, sum(n) AS n, max(n) AS most FROM rows_of_rules GROUP BY field_a, field_b, implied_field, va, vb
)
SELECT field_a, field_b, implied_field, CAST(sum(n) AS BIGINT) AS n_items,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_tested, CAST(sum(n - most) AS BIGINT) AS n_exceptions
FROM classes GROUP BY field_a, field_b, implied_field
