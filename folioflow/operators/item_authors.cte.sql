-- Ordered author strings with the 2048-byte cap.
SELECT shard_id, item_id, authors_full, n_links,
       CASE WHEN octet_length(encode(authors_full)) <= 2048 THEN authors_full
            ELSE coalesce(try(decode(encode(authors_full)[1:2048])), try(decode(encode(authors_full)[1:2047])),
                          try(decode(encode(authors_full)[1:2046])), try(decode(encode(authors_full)[1:2045]))) END AS authors,
       octet_length(encode(authors_full)) >= 2048 AS authors_at_cap
FROM (
  SELECT shard_id, item_id,
         string_agg(first_name || chr(9) || last_name, chr(10) ORDER BY order_index, creator_id, creator_type_id) AS authors_full,
         count(*) AS n_links
  FROM (
    SELECT DISTINCT l.shard_id, l.item_id, l.creator_id, l.creator_type_id, l.order_index, c.first_name, c.last_name
    FROM item_creators l JOIN creators c ON c.shard_id = l.shard_id AND c.creator_id = l.creator_id
    WHERE c.first_name IS NOT NULL AND c.last_name IS NOT NULL
  ) GROUP BY shard_id, item_id
)
