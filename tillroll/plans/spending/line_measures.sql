-- uses: purchases, pack_sizes
SELECT
    place, file_id, line_no, item_name, quantity, CASE WHEN place = 'A' THEN strict_kg END AS pack_kg,
    amount_ps, mass_kg,
    CASE WHEN pack_kg IS NOT NULL THEN 'pack' WHEN quantity <> floor(quantity) THEN 'weighed' ELSE 'none' END
        AS mass_source
FROM purchases
LEFT JOIN pack_sizes USING (item_name)
