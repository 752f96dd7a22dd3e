WITH c AS (SELECT DISTINCT * FROM index_receipts)
SELECT run_id, count(DISTINCT shard_id) AS n_shards,
       CAST(coalesce(sum(n_docs) FILTER (WHERE status_code BETWEEN 200 AND 299), 0) AS BIGINT) AS n_docs_ok,
       count(*) AS n_batches, CAST(sum(elapsed_ms) AS BIGINT) AS busy_ms,
       (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1000000.0 AS span_seconds,
       CASE WHEN sum(elapsed_ms) <> 0
            THEN coalesce(sum(n_docs) FILTER (WHERE status_code BETWEEN 200 AND 299), 0) * 1000.0 / sum(elapsed_ms) END AS docs_per_second
FROM c GROUP BY run_id
