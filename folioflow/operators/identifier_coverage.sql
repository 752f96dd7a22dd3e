-- with: document_rows
SELECT s.shard_id, count(d.item_id) AS n_docs,
       count(d.doi_id) AS n_doi, count(d.isbn_id) AS n_isbn, count(d.pmid) AS n_pmid, count(d.pmcid) AS n_pmcid,
       count(d.year) AS n_year, count(d.abstract) AS n_abstract, count(d.hash) AS n_hash,
       count(*) FILTER (WHERE d.authors_at_cap) AS n_at_cap
FROM (SELECT DISTINCT shard_id FROM shard_catalog WHERE state = 'up') s
LEFT JOIN document_rows d ON d.shard_id = s.shard_id
GROUP BY s.shard_id
