-- with: run_rows, run_marks
WITH doc_marks AS (
  SELECT shard_id, max(greatest(modified_at, pdf_modified_at)) AS doc_mark FROM run_rows GROUP BY shard_id
),
new_marks AS (
  SELECT m.shard_id, greatest(c.high_water, d.doc_mark) AS new_mark
  FROM run_marks m LEFT JOIN checkpoints c ON c.shard_id = m.shard_id LEFT JOIN doc_marks d ON d.shard_id = m.shard_id
)
SELECT coalesce(c.shard_id, n.shard_id) AS shard_id,
       CASE WHEN n.shard_id IS NOT NULL THEN greatest(c.high_water, n.new_mark) ELSE c.high_water END AS high_water
FROM checkpoints c FULL OUTER JOIN new_marks n ON n.shard_id = c.shard_id
WHERE c.shard_id IS NOT NULL OR n.new_mark IS NOT NULL
