-- with: changed_keys
SELECT * FROM changed_keys
