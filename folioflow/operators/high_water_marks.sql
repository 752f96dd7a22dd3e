-- with: run_rows
SELECT shard_id, max(greatest(modified_at, pdf_modified_at)) AS high_water,
       strftime(max(greatest(modified_at, pdf_modified_at)), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS high_water_iso
FROM run_rows WHERE coalesce(modified_at, pdf_modified_at) IS NOT NULL
GROUP BY shard_id
