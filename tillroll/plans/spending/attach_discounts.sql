-- uses: store_a_sales
SELECT
    file_id, line_no, item_name, total, discount_value, if(discounted, 'yes', 'no') AS discount,
    coalesce(if(discounted, total - discount_value, total) / 100, 0) AS cost
FROM store_a_sales
