-- Attribute rows with a NULL value, or a blank value in a field the feed reads.
SELECT shard_id, item_id, field_id, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'blank_value' END AS reason
FROM item_fields
WHERE value IS NULL
   OR (field_id IN (110, 111, 112, 113, 90, 14, 26, 11, 22)
       AND regexp_matches(value, '^[\t-\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*$'))
