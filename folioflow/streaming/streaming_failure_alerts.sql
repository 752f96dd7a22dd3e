-- One alert per run and shard with a failed batch: its earliest failed receipt.
SELECT run_id, shard_id, f.sent_at AS first_failed_at, f.batch_no AS first_batch_no, f.reason AS reason
FROM (
  SELECT run_id, shard_id,
         min({'sent_at': sent_at, 'batch_no': batch_no,
              'reason': coalesce(CAST(status_code AS VARCHAR), error)}) AS f
  FROM index_receipts
  WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299
  GROUP BY 1, 2
)
