-- with: field_pivot
SELECT shard_id, item_id, isbn,
       nullif(regexp_extract(regexp_replace(isbn, '[^0-9X ]', '', 'g'), '(?:^| )([0-9X]{10}|[0-9]{13})(?: |$)', 1), '') AS isbn_id
FROM field_pivot WHERE isbn IS NOT NULL
