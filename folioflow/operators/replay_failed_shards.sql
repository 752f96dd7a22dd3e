-- with: run_rows
WITH runs AS (
  SELECT shard_id, run_id, bool_or(NOT coalesce(status_code BETWEEN 200 AND 299, false)) AS failed
  FROM (SELECT DISTINCT * FROM index_receipts) GROUP BY shard_id, run_id
),
last AS (
  SELECT shard_id, run_id, failed FROM (
    SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY run_id DESC) AS rn FROM runs) WHERE rn = 1
)
SELECT r.shard_id, r.item_id, r.title, r.authors, r.abstract, r.year, r.identifiers, r.hash, r.authors_at_cap, r.mode,
       l.run_id AS failed_run_id
FROM run_rows r JOIN last l ON l.shard_id = r.shard_id AND l.failed
