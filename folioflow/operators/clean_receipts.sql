SELECT DISTINCT run_id, shard_id, batch_no, n_docs, status_code, error, sent_at, elapsed_ms,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN 'ok' WHEN status_code IS NOT NULL THEN 'http_error'
            ELSE 'transport_error' END AS outcome
FROM index_receipts
