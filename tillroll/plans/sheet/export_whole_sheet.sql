-- uses: append_to_sheet
WITH cells AS (
    SELECT * EXCLUDE (household_id) FROM sheet_rows
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (batch_no, cost, amount_ps, mass_kg, amount_pln) REPLACE (ex_rate::VARCHAR AS ex_rate),
        regexp_replace(
            (COLUMNS('^(cost|amount_ps|mass_kg|amount_pln)$')::VARCHAR)::DECIMAL(38, 6)::VARCHAR, '\.?0*$', ''
        )
    FROM append_to_sheet
)
SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no)), '') FROM cells
