WITH r AS (SELECT DISTINCT * FROM index_receipts),
live AS (SELECT DISTINCT shard_id FROM shard_catalog WHERE state = 'up'),
runs AS (SELECT DISTINCT run_id FROM index_receipts),
per AS (
  SELECT run_id, shard_id, count(*) AS n_batches,
         sum(CASE WHEN status_code BETWEEN 200 AND 299 THEN n_docs ELSE 0 END) AS n_docs,
         count(*) FILTER (WHERE NOT coalesce(status_code BETWEEN 200 AND 299, false)) AS n_failed,
         min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
  FROM r GROUP BY run_id, shard_id
)
SELECT runs.run_id, live.shard_id, coalesce(p.n_batches, 0) AS n_batches, CAST(coalesce(p.n_docs, 0) AS BIGINT) AS n_docs,
       coalesce(p.n_failed, 0) AS n_failed, coalesce(p.n_failed, 0) > 0 AS failed, p.first_sent_at, p.last_sent_at
FROM runs CROSS JOIN live LEFT JOIN per p ON p.run_id = runs.run_id AND p.shard_id = live.shard_id
