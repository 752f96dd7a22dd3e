-- with: document_rows, item_authors
SELECT d.shard_id, d.item_id, CAST(octet_length(encode(a.authors_full)) AS BIGINT) AS bytes_full,
       CAST(octet_length(encode(d.authors)) AS INT) AS bytes_sent, a.n_links,
       CAST(len(string_split(d.authors, chr(10))) AS INT) AS n_sent,
       octet_length(encode(d.authors)) < 2048 AND octet_length(encode(a.authors_full)) > 2048 AS cut_inside_char
FROM document_rows d JOIN item_authors a ON a.shard_id = d.shard_id AND a.item_id = d.item_id
WHERE d.authors_at_cap
