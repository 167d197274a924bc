-- uses: spending_lines
SELECT
    household_id, (position - 1) // 500 AS batch_no, count(*) AS row_count, sum(cents)::BIGINT AS cents,
    min(day) AS first_day, max(day) AS last_day, count(DISTINCT category) AS categories
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY household_id ORDER BY day NULLS FIRST, time NULLS FIRST, place, file_id, line_no
    ) AS position
    FROM spending_lines
)
GROUP BY ALL
