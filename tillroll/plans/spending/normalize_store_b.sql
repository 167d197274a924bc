-- uses: store_b_values, listed_keywords
SELECT
    file_id, line_no,
    coalesce(price - abs(discount_value), 0) AS cost,
    coalesce(floor(quantity), 0) AS amount_ps,
    if(quantity <> floor(quantity), quantity, 0) AS mass_kg,
    discount, 'PLN' AS currency, 1 AS ex_rate, cost AS amount_pln,
    coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type,
    strftime(day, '%m/%d/%Y') AS date, time, 'B' AS place
FROM store_b_values
LEFT JOIN listed_keywords ON contains(lower(item_name), lower(keyword))
