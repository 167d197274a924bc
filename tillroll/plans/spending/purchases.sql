-- Each purchased line of both stores once, with its upload and source quantity.
-- uses: store_a_sales, receipt_dates, store_b_values
SELECT
    'A' AS place, file_id, line_no, household_id, file_name, uploaded_at, item_name, quantity,
    instant::DATE AS day, strftime(instant, '%H:%M') AS time, amount_ps, mass_kg,
    coalesce(total - coalesce(discount_value, 0), 0) AS cents,
    if(total IS NULL, 0, coalesce(discount_value, 0)) AS saved_cents
FROM store_a_sales
JOIN (SELECT DISTINCT file_id, household_id, file_name, uploaded_at FROM receipts_a) USING (file_id)
LEFT JOIN (
    SELECT file_id, arg_min(instant, position) AS instant FROM receipt_dates WHERE instant IS NOT NULL GROUP BY file_id
) USING (file_id)
UNION ALL
SELECT DISTINCT
    'B', file_id, line_no, household_id, file_name, uploaded_at, item_name, quantity, day,
    CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?') THEN left(time, 5) END,
    coalesce(floor(quantity), 0),
    if(quantity <> floor(quantity), quantity, 0),
    coalesce(round(100 * price) - coalesce(round(100 * abs(discount_value)), 0), 0)::BIGINT,
    if(price IS NULL, 0, coalesce(round(100 * abs(discount_value)), 0))::BIGINT
FROM store_b_values
