-- uses: normalize_store_a, normalize_store_b
SELECT
    position + (SELECT coalesce(max(row_no), 0) FROM sheet_rows) AS row_no, (position - 1) // 500 AS batch_no,
    * EXCLUDE (file_id, line_no, position)
FROM (
    SELECT *, row_number() OVER (
        ORDER BY date NULLS FIRST, time NULLS FIRST, place, file_id, line_no, category, type
    ) AS position
    FROM (FROM normalize_store_a UNION ALL FROM normalize_store_b)
)
