-- The distinct non-null item names of both stores.
FROM (SELECT unnest(body).sellLine.name AS item_name FROM receipts_a UNION SELECT item_name FROM receipt_lines_b)
WHERE item_name IS NOT NULL
