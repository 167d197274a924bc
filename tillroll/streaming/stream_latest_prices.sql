-- uses: store_b_values
SELECT item_name, day, file_id, price / quantity AS unit_price
FROM store_b_values
WHERE item_name IS NOT NULL AND day <= uploaded_at::DATE AND price > 0 AND quantity > 0
QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY day DESC, uploaded_at DESC, file_id DESC, line_no DESC) = 1
