-- with: run_rows, run_marks
WITH loads AS (
  SELECT m.shard_id, m.mode, count(r.item_id) AS n_docs,
         CAST(coalesce(sum(coalesce(strlen(r.title), 0) + coalesce(strlen(r.authors), 0) + coalesce(strlen(r.abstract), 0)
           + coalesce(strlen(r.year), 0) + coalesce(strlen(r.identifiers), 0) + coalesce(strlen(r.hash), 0)), 0) AS BIGINT) AS n_bytes
  FROM run_marks m LEFT JOIN run_rows r ON r.shard_id = m.shard_id
  GROUP BY m.shard_id, m.mode
)
SELECT shard_id, mode, n_docs, CAST(ceil(n_docs / 100.0) AS BIGINT) AS n_batches, n_bytes,
       CASE WHEN sum(n_bytes) OVER () > 0 THEN n_bytes / sum(n_bytes) OVER () ELSE 0.0 END AS share,
       row_number() OVER (ORDER BY n_bytes DESC, shard_id) AS load_rank
FROM loads
