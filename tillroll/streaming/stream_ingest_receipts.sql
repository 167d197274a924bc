-- uses: landed_spending_rows
SELECT file_id, line_no, household_id, landed_spending_rows.* EXCLUDE (file_id, line_no)
FROM landed_spending_rows
JOIN landing_files USING (file_id)
