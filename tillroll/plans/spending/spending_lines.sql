-- uses: purchases, classify_longest
SELECT
    place, file_id, line_no, household_id, item_name, day, time, amount_ps, mass_kg, cents, saved_cents,
    coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type
FROM purchases
LEFT JOIN classify_longest USING (item_name)
