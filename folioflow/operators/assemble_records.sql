-- with: records
SELECT * FROM records
