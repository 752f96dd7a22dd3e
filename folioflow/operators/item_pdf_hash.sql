-- with: pdf_pick
SELECT * FROM pdf_pick
