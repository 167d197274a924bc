-- Store B's rows, repeats included, with non-finite numbers as null and the valid date as day.
SELECT
    * REPLACE (
        CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(discount_value) THEN discount_value END AS discount_value
    ),
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
FROM receipt_lines_b
