-- uses: clean_sheet_rows
WITH islands AS (
    SELECT *, row_number() OVER (ORDER BY row_no)
        - row_number() OVER (PARTITION BY household_id, date, time, place ORDER BY row_no) AS island
    FROM sheet_rows SEMI JOIN clean_sheet_rows USING (row_no)
), blocks AS (
    SELECT
        min(row_no) AS first_row_no, max(row_no) AS last_row_no, household_id, count(*) AS row_count,
        list([cost, amount_ps, mass_kg, discount, currency, ex_rate, amount_pln, category, type, date, time, place]
            ORDER BY row_no) AS cells
    FROM islands
    GROUP BY household_id, date, time, place, island
)
SELECT * EXCLUDE (cells), min(first_row_no) OVER (PARTITION BY household_id, cells) AS original_row_no
FROM blocks
QUALIFY first_row_no > original_row_no
