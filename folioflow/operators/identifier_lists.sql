-- with: field_pivot
SELECT shard_id, item_id, doi_id, isbn_id, pmid, pmcid,
       nullif(concat_ws(chr(10), 'doi:' || doi_id, 'isbn:' || isbn_id, 'pmid:' || pmid, 'pmcid:' || pmcid), '') AS identifiers
FROM (
  SELECT shard_id, item_id,
         nullif(regexp_extract(doi, '(10\.[0-9]+/[^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+)', 1), '') AS doi_id,
         nullif(regexp_extract(regexp_replace(isbn, '[^0-9X ]', '', 'g'), '(?:^| )([0-9X]{10}|[0-9]{13})(?: |$)', 1), '') AS isbn_id,
         nullif(regexp_extract(extra, 'PMID:[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]([0-9]{1,9})', 1), '') AS pmid,
         nullif(regexp_extract(extra, 'PMCID:[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}](PMC[0-9]{1,9})', 1), '') AS pmcid
  FROM field_pivot
)
