-- with: live_items
SELECT * FROM live_items
