-- uses: store_b_values
SELECT
    strftime(uploaded_at, '%Y-%m') AS month, count(*) AS lines, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (item_name IS NULL OR trim(item_name, ' ') = '') AS no_name,
    count(*) FILTER (quantity IS NULL OR quantity = 0) AS bad_quantity,
    count(*) FILTER (price IS NULL OR price = 0) AS bad_price,
    count(*) FILTER (price IS NOT NULL AND discount_value IS NULL) AS zeroed_cost,
    count(*) FILTER (day IS NULL) AS bad_date,
    count(*) FILTER (day > uploaded_at::DATE) AS future_date,
    count(*) FILTER (time IS NULL OR NOT regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d')) AS bad_time,
    count(*) FILTER (discount IS DISTINCT FROM if(discount_value <> 0, 'yes', 'no')) AS bad_flag
FROM (SELECT *, count(*) AS copies FROM store_b_values GROUP BY ALL)
GROUP BY month
