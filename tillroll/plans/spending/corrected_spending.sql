-- uses: purchases, attach_discounts, store_b_values, classify_longest
WITH lines AS (
    SELECT place, purchases.item_name, cents / 100 AS cost, amount_ps, mass_kg, discount, day, time
    FROM purchases
    JOIN attach_discounts USING (file_id, line_no)
    WHERE place = 'A'
    UNION ALL
    SELECT place, purchases.item_name, cents / 100, amount_ps, mass_kg, discount, purchases.day, printed.time
    FROM purchases
    JOIN (SELECT DISTINCT * FROM store_b_values) AS printed USING (file_id, line_no)
    WHERE place = 'B'
)
SELECT
    cost, amount_ps, mass_kg, nullif(discount, '') AS discount, 'PLN' AS currency, 1 AS ex_rate, cost AS amount_pln,
    nullif(coalesce(category, 'Other'), '') AS category, nullif(coalesce(type, 'Other'), '') AS type,
    strftime(day, '%m/%d/%Y') AS date, nullif(time, '') AS time, place
FROM lines
LEFT JOIN classify_longest USING (item_name)
