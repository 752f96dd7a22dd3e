-- with: run_rows
SELECT shard_id, item_id, title, authors, abstract, year, identifiers, hash, authors_at_cap, mode FROM run_rows
