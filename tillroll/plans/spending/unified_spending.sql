-- uses: normalize_store_a, normalize_store_b
SELECT rank() OVER (ORDER BY date NULLS FIRST, time NULLS FIRST) AS sort_rank, * EXCLUDE (file_id, line_no)
FROM (FROM normalize_store_a UNION ALL FROM normalize_store_b)
