WITH runs AS (
  SELECT shard_id, run_id, bool_or(NOT coalesce(status_code BETWEEN 200 AND 299, false)) AS failed
  FROM (SELECT DISTINCT * FROM index_receipts) GROUP BY shard_id, run_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY run_id) AS pos,
         count(*) OVER (PARTITION BY shard_id) AS n_runs,
         sum(CASE WHEN failed THEN 1 ELSE 0 END) OVER (PARTITION BY shard_id ORDER BY run_id ROWS UNBOUNDED PRECEDING) AS fpos
  FROM runs
),
islands AS (
  SELECT shard_id, pos - fpos AS island, count(*) AS len, max(pos) AS end_pos, max(n_runs) AS n_runs
  FROM numbered WHERE failed GROUP BY shard_id, pos - fpos
)
SELECT s.shard_id, s.n_runs, CAST(coalesce(max(i.len), 0) AS INT) AS longest_streak,
       CAST(coalesce(max(i.len) FILTER (WHERE i.end_pos = s.n_runs), 0) AS INT) AS current_streak, s.last_run_id
FROM (SELECT shard_id, count(*) AS n_runs, max(run_id) AS last_run_id FROM runs GROUP BY shard_id) s
LEFT JOIN islands i ON i.shard_id = s.shard_id
GROUP BY s.shard_id, s.n_runs, s.last_run_id
