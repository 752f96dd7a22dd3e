-- with: item_authors
SELECT shard_id, item_id, authors_full, authors, authors_at_cap, n_links FROM item_authors
