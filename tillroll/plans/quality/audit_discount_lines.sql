-- uses: receipt_body
SELECT
    own.file_id, own.line_no, own.line.discountLine.value AS value, sale.line_no AS sale_line_no,
    CASE
        WHEN sale.line_no IS NULL THEN 'leading'
        WHEN sale.line_no = own.line_no - 1 THEN if(own.line.discountLine.isDiscount IS NULL, 'no_flag', 'applied')
        WHEN previous.line.discountLine IS NOT NULL THEN 'stacked'
        ELSE 'detached'
    END AS status
FROM receipt_body own
ASOF LEFT JOIN (FROM receipt_body WHERE line.sellLine IS NOT NULL) sale
    ON own.file_id = sale.file_id AND own.line_no > sale.line_no
LEFT JOIN receipt_body previous ON previous.file_id = own.file_id AND previous.line_no = own.line_no - 1
WHERE own.line.discountLine IS NOT NULL
