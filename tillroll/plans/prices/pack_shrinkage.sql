-- uses: daily_prices, pack_sizes
WITH packs AS (
    SELECT
        item_name, strict_kg, regexp_replace(item_name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', '') AS stem,
        min(day) AS first_day, arg_min(unit_cents, day) / strict_kg AS first_price,
        max(day) AS last_day, arg_max(unit_cents, day) / strict_kg AS last_price
    FROM daily_prices
    JOIN pack_sizes USING (item_name)
    WHERE place = 'A' AND strict_kg > 0
    GROUP BY item_name, strict_kg
)
SELECT
    larger.item_name AS old_name, smaller.item_name AS new_name,
    larger.strict_kg AS old_kg, smaller.strict_kg AS new_kg,
    larger.last_day AS old_last_day, smaller.first_day AS new_first_day,
    smaller.first_price / nullif(larger.last_price, 0) AS kg_price_ratio
FROM packs larger
JOIN packs smaller USING (stem)
WHERE smaller.strict_kg < larger.strict_kg AND smaller.first_day > larger.last_day
