-- uses: purchases, spending_lines
WITH current_files AS (
    FROM (
        SELECT 'A' AS place, household_id, file_name, uploaded_at, file_id FROM receipts_a
        UNION SELECT 'B', household_id, file_name, uploaded_at, file_id FROM receipt_lines_b
    )
    QUALIFY row_number() OVER (PARTITION BY place, household_id, file_name ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT place, file_id, line_no, household_id, file_name, day, cents, category
FROM spending_lines
JOIN (SELECT place, file_id, line_no, file_name FROM purchases) USING (place, file_id, line_no)
JOIN current_files USING (place, household_id, file_name, file_id)
