-- input: receipts_a = landed_receipts
-- uses: receipt_body, receipt_dates
SELECT
    file_id, line_no,
    CASE WHEN line.sellLine NOTNULL THEN 'sell' WHEN line.discountLine NOTNULL THEN 'discount' ELSE 'other' END AS kind,
    line.sellLine.name, line.sellLine.quantity, line.sellLine.total,
    line.discountLine.value AS discount_value, line.discountLine.isDiscount AS is_discount,
    coalesce(dates, 0)::INT AS date_count, first_date
FROM receipt_body
LEFT JOIN (
    SELECT file_id, count(*) AS dates, arg_min(printed, position) AS first_date FROM receipt_dates GROUP BY file_id
) USING (file_id)
