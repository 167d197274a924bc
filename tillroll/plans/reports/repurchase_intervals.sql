-- uses: spending_lines
SELECT
    household_id, type, count(*) AS purchase_days, median(gap)::DOUBLE AS median_gap_days,
    max(gap)::INT AS longest_gap_days, max(day) AS last_day, max(day) + ceil(median(gap))::INT AS due_day
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY household_id, type ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT household_id, type, day
        FROM spending_lines
        WHERE day IS NOT NULL AND cents > 0 AND type <> 'Other'
    )
)
GROUP BY household_id, type
HAVING count(*) >= 3
