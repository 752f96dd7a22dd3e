-- with: records
WITH k AS (
  SELECT shard_id, item_id,
         translate(nullif(regexp_extract(doi, '(10\.[0-9]+/[^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS doi_key
  FROM records
)
SELECT doi_key, count(DISTINCT (shard_id, item_id)) AS n_items, count(DISTINCT shard_id) AS n_shards,
       arg_min(shard_id, {'s': shard_id, 'i': item_id}) AS first_shard_id, arg_min(item_id, {'s': shard_id, 'i': item_id}) AS first_item_id
FROM k WHERE doi_key IS NOT NULL GROUP BY doi_key HAVING count(DISTINCT (shard_id, item_id)) >= 2
