WITH c AS (
  SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM index_receipts
),
runs AS (SELECT shard_id, run_id, bool_or(NOT ok) AS failed FROM c GROUP BY shard_id, run_id)
SELECT r.shard_id, r.n_runs, r.n_failed_runs, r.n_failed_runs / r.n_runs AS failure_rate,
       e.n_http_errors, e.n_transport_errors, e.last_failure_at
FROM (SELECT shard_id, count(*) AS n_runs, count(*) FILTER (WHERE failed) AS n_failed_runs FROM runs GROUP BY shard_id) r
JOIN (SELECT shard_id,
             count(*) FILTER (WHERE NOT ok AND status_code IS NOT NULL) AS n_http_errors,
             count(*) FILTER (WHERE status_code IS NULL) AS n_transport_errors,
             max(sent_at) FILTER (WHERE NOT ok) AS last_failure_at
      FROM c GROUP BY shard_id) e ON e.shard_id = r.shard_id
