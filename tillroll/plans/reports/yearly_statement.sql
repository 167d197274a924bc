-- uses: spending_lines, clean_sheet_rows, convert_sheet_amounts
SELECT
    household_id, year(day)::INT AS year, category,
    coalesce(sum(worth) FILTER (quarter(day) = 1), 0) AS q1_pln,
    coalesce(sum(worth) FILTER (quarter(day) = 2), 0) AS q2_pln,
    coalesce(sum(worth) FILTER (quarter(day) = 3), 0) AS q3_pln,
    coalesce(sum(worth) FILTER (quarter(day) = 4), 0) AS q4_pln,
    coalesce(sum(worth), 0) AS total_pln, count(*) AS entries, count(*) - count(worth) AS unpriced
FROM (
    SELECT household_id, day, category, cents / 100 AS worth FROM spending_lines
    UNION ALL
    SELECT household_id, day, category, converted.amount_pln
    FROM clean_sheet_rows JOIN convert_sheet_amounts converted USING (row_no)
)
WHERE day IS NOT NULL
GROUP BY ALL
