SELECT field_id, count(*) AS n_rows, count(DISTINCT (shard_id, item_id)) AS n_items,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value = '') AS n_empty,
       count(*) FILTER (WHERE value <> '' AND regexp_matches(value, '^[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*$')) AS n_blank,
       count(DISTINCT value) AS n_distinct,
       CAST(max(length(value)) AS INT) AS max_chars, avg(length(value)) AS avg_chars
FROM item_fields GROUP BY field_id
