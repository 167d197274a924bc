-- uses: store_b_values
SELECT *, median(unit_price) OVER item AS median_price
FROM (
    SELECT DISTINCT file_id, line_no, item_name, price / quantity AS unit_price
    FROM store_b_values
    WHERE item_name IS NOT NULL AND price > 0 AND quantity > 0
)
WINDOW item AS (PARTITION BY item_name)
QUALIFY count(*) OVER item >= 10 AND (unit_price > 5 * median_price OR unit_price < median_price / 5)
