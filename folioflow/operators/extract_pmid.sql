-- with: field_pivot
SELECT shard_id, item_id, extra,
       nullif(regexp_extract(extra, 'PMID:[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]([0-9]{1,9})', 1), '') AS pmid
FROM field_pivot WHERE extra IS NOT NULL
