-- with: field_pivot
WITH isbns AS (
  SELECT shard_id, item_id,
         nullif(regexp_extract(regexp_replace(isbn, '[^0-9X ]', '', 'g'), '(?:^| )([0-9X]{10}|[0-9]{13})(?: |$)', 1), '') AS isbn_id
  FROM field_pivot WHERE isbn IS NOT NULL
),
scored AS (
  SELECT *,
    length(isbn_id) = 10 AND regexp_matches(isbn_id, '^[0-9]{9}[0-9X]$') AND
      (SELECT sum(CASE WHEN substr(isbn_id, i, 1) = 'X' THEN 10 ELSE TRY_CAST(substr(isbn_id, i, 1) AS INT) END * (11 - i))
       FROM range(1, 11) r(i)) % 11 = 0 AS v10,
    length(isbn_id) = 13 AND regexp_matches(isbn_id, '^[0-9]{13}$') AND
      (SELECT sum(TRY_CAST(substr(isbn_id, i, 1) AS INT) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)
       FROM range(1, 14) r(i)) % 10 = 0 AS v13
  FROM isbns WHERE isbn_id IS NOT NULL
)
SELECT shard_id, item_id, isbn_id, CAST(length(isbn_id) AS INT) AS isbn_length, coalesce(v10 OR v13, false) AS valid,
       CASE WHEN v10 THEN '978' || substr(isbn_id, 1, 9) ||
              CAST((10 - (SELECT sum(CAST(substr('978' || substr(isbn_id, 1, 9), i, 1) AS INT) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)
                          FROM range(1, 13) r(i)) % 10) % 10 AS VARCHAR)
            WHEN v13 THEN isbn_id END AS isbn13
FROM scored
