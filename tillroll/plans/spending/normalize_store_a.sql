-- uses: store_a_sales, receipt_dates, listed_keywords
SELECT
    file_id, line_no,
    coalesce(if(discounted, total - discount_value, total) / 100, 0) AS cost,
    amount_ps, mass_kg,
    if(discounted, 'yes', 'no') AS discount,
    'PLN' AS currency, 1 AS ex_rate, cost AS amount_pln,
    coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type,
    strftime(instant, '%m/%d/%Y') AS date, strftime(instant, '%H:%M') AS time, 'A' AS place
FROM receipts_a
JOIN store_a_sales USING (file_id)
JOIN receipt_dates USING (file_id)
LEFT JOIN listed_keywords ON contains(lower(item_name), lower(keyword))
