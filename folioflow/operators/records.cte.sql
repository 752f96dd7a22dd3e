-- with: live_items, field_pivot, item_authors, pdf_pick
-- Assembled records: live items with a title value, their fields, authors and chosen PDF.
SELECT r.shard_id, r.item_id, r.item_type_id, r.modified_at, p.title, p.title_field_id,
       p.abstract, p.date, p.doi, p.isbn, p.extra,
       a.authors_full, a.authors, a.authors_at_cap, k.storage_hash AS pdf_hash, k.attachment_modified_at AS pdf_modified_at
FROM live_items r
JOIN field_pivot p ON p.shard_id = r.shard_id AND p.item_id = r.item_id
LEFT JOIN item_authors a ON a.shard_id = r.shard_id AND a.item_id = r.item_id
LEFT JOIN pdf_pick k ON k.shard_id = r.shard_id AND k.item_id = r.item_id
WHERE p.title IS NOT NULL
