-- uses: purchases
WITH forms(standing, day_source, form, format) AS (
    VALUES
        (1, 'as_read', '\d{4}-\d\d-\d\d', '%Y-%m-%d'),
        (2, 'day_first', '\d\d\.\d\d\.\d{4}', '%d.%m.%Y'),
        (2, 'day_first', '\d\d/\d\d/\d{4}', '%d/%m/%Y'),
        (3, 'swapped', '\d{4}-\d\d-\d\d', '%Y-%d-%m')
),
readings AS (
    SELECT DISTINCT
        file_id, line_no, standing, day_source, uploaded_at,
        CASE format
            WHEN '%Y-%m-%d' THEN try_strptime(date, '%Y-%m-%d')
            WHEN '%Y-%d-%m' THEN try_strptime(date, '%Y-%d-%m')
            ELSE try_strptime(date, ['%d.%m.%Y', '%d/%m/%Y'])
        END::DATE AS own_day
    FROM receipt_lines_b
    JOIN forms ON regexp_full_match(date, form)
),
own AS (
    FROM readings
    WHERE own_day BETWEEN DATE '0001-01-01' AND uploaded_at::DATE
    QUALIFY standing = min(standing) OVER (PARTITION BY file_id, line_no)
),
usual AS (
    SELECT file_id, own_day AS usual_day
    FROM own
    GROUP BY file_id, own_day
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, own_day) = 1
)
SELECT
    file_id, line_no, household_id, purchases.day AS old_day, coalesce(own_day, usual_day) AS day,
    coalesce(day_source, if(usual_day IS NULL, 'unknown', 'receipt')) AS day_source, cents
FROM purchases
LEFT JOIN own USING (file_id, line_no)
LEFT JOIN usual USING (file_id)
WHERE place = 'B'
