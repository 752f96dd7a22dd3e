-- with: document_rows
SELECT shard_id, count(*) AS n, CAST(min(length(abstract)) AS INT) AS min_chars, CAST(max(length(abstract)) AS INT) AS max_chars,
       avg(length(abstract)) AS mean_chars,
       CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY length(abstract)) AS INT) AS median_chars,
       count(*) FILTER (WHERE length(abstract) > 10000) AS n_over_10k
FROM document_rows WHERE abstract IS NOT NULL GROUP BY shard_id
