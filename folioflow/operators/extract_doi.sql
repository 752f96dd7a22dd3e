-- with: field_pivot
SELECT shard_id, item_id, doi,
       nullif(regexp_extract(doi, '(10\.[0-9]+/[^\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+)', 1), '') AS doi_id
FROM field_pivot WHERE doi IS NOT NULL
