-- uses: landed_spending_rows
SELECT * EXCLUDE (file_id, line_no) FROM landed_spending_rows
