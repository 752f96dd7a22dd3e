-- with: field_pivot
SELECT * FROM field_pivot
