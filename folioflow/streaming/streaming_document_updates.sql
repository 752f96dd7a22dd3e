-- with: document_rows
-- The full feed's documents with the newest item time seen for each.
SELECT d.shard_id, d.item_id, d.title, d.authors, d.abstract, d.year, d.identifiers, d.hash, d.authors_at_cap,
       s.last_seen_at
FROM document_rows d
JOIN (SELECT shard_id, item_id, max(modified_at) AS last_seen_at FROM library_items GROUP BY 1, 2) s
  USING (shard_id, item_id)
