WITH cells AS (
    SELECT row_no, household_id, nullif(trim(COLUMNS(* EXCLUDE (row_no, household_id)), ' '), '') FROM sheet_rows
), entries AS (
    SELECT
        *,
        [cost, amount_ps, mass_kg, ex_rate, amount_pln] AS texts,
        [CASE WHEN regexp_full_match(cell, '-?\d+([.,]\d+)?') THEN try_cast(replace(cell, ',', '.') AS DOUBLE) END
            FOR cell IN texts] AS numbers,
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS day
    FROM cells
    WHERE list_count(texts || [discount, currency, category, type, date, time, place]) > 0
        AND lower(cost) IS DISTINCT FROM 'cost'
)
SELECT
    row_no, household_id, numbers[1] AS cost, numbers[2] AS amount_ps, numbers[3] AS mass_kg, discount,
    coalesce(upper(currency), 'PLN') AS currency, numbers[4] AS ex_rate, numbers[5] AS amount_pln,
    coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type, day, time, place,
    (list_count(texts) - list_count(numbers) + (date IS NOT NULL AND day IS NULL)::INT)::INT AS bad_cells
FROM entries
