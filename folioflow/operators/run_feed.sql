-- with: run_rows, run_marks
WITH per AS (
  SELECT shard_id, count(*) AS n_docs, max(greatest(modified_at, pdf_modified_at)) AS doc_mark FROM run_rows GROUP BY shard_id
)
SELECT m.shard_id, m.mode, coalesce(p.n_docs, 0) AS n_docs, CAST(ceil(coalesce(p.n_docs, 0) / 100.0) AS BIGINT) AS n_batches,
       c.high_water AS old_mark, greatest(c.high_water, p.doc_mark) AS new_mark, false AS failed
FROM run_marks m LEFT JOIN checkpoints c ON c.shard_id = m.shard_id LEFT JOIN per p ON p.shard_id = m.shard_id
