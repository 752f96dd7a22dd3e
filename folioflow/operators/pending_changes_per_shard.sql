-- with: run_rows, run_marks
SELECT m.shard_id, m.mode,
       count(r.item_id) AS n_docs,
       count(r.item_id) FILTER (WHERE r.mode = 'incremental' AND r.modified_at >= r.high_water) AS n_by_item,
       count(r.item_id) FILTER (WHERE r.mode = 'incremental' AND NOT coalesce(r.modified_at >= r.high_water, false)) AS n_by_pdf_only,
       count(r.item_id) FILTER (WHERE r.mode = 'incremental' AND r.modified_at = r.high_water) AS n_on_mark
FROM run_marks m LEFT JOIN run_rows r ON r.shard_id = m.shard_id
GROUP BY m.shard_id, m.mode
