-- Each store A sale once, with the discount on the next line, its pieces and its mass.
-- uses: receipt_body
WITH parsed AS (
    SELECT
        sale.file_id, sale.line_no,
        sale.line.sellLine.name AS item_name,
        replace(sale.line.sellLine.quantity, ',', '.') AS quantity_text,
        CASE WHEN regexp_full_match(quantity_text, '\s*[-+.0-9eE]+\s*') AND isfinite(try_cast(quantity_text AS DOUBLE))
            THEN try_cast(quantity_text AS DOUBLE) END AS quantity,
        sale.line.sellLine.total AS total,
        next.line.discountLine.isDiscount IS NOT NULL AS discounted,
        CASE WHEN discounted THEN next.line.discountLine.value END AS discount_value,
        regexp_extract(item_name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', ['number', 'unit']) AS size
    FROM receipt_body sale
    LEFT JOIN receipt_body next ON next.file_id = sale.file_id AND next.line_no = sale.line_no + 1
    WHERE sale.line.sellLine IS NOT NULL
)
SELECT
    * EXCLUDE (quantity_text, size),
    try_cast(replace(size.number, ',', '.') AS DOUBLE) / if(size.unit IN ('g', 'ml'), 1000, 1) AS pack_kg,
    if(quantity = floor(quantity), quantity, 1) AS amount_ps,
    amount_ps * coalesce(pack_kg, if(quantity <> floor(quantity), quantity, 0)) AS mass_kg
FROM parsed
