-- with: run_marks
SELECT * FROM run_marks
