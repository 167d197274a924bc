-- The twelve columns for the accepted files, with their file and line. Empty text is null.
-- input: receipts_a = landed_receipts
-- input: receipt_lines_b = scan_csv_receipts
-- uses: normalize_store_a, normalize_store_b
SELECT * REPLACE (
    nullif(discount, '') AS discount, nullif(category, '') AS category, nullif(type, '') AS type,
    nullif(time, '') AS time
)
FROM (FROM normalize_store_a UNION ALL FROM normalize_store_b)
