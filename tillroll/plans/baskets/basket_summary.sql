-- uses: spending_lines
WITH leaders AS (
    SELECT place, file_id, category AS top_category, sum(cents)::BIGINT AS top_cents
    FROM spending_lines
    GROUP BY place, file_id, category
    QUALIFY row_number() OVER (PARTITION BY place, file_id ORDER BY top_cents DESC, category) = 1
)
SELECT
    place, file_id, min(household_id) AS household_id, min(day) AS day, count(*) AS lines,
    count(DISTINCT item_name) AS names, sum(cents)::BIGINT AS cents, sum(saved_cents)::BIGINT AS saved_cents,
    top_category, top_cents
FROM spending_lines
JOIN leaders USING (place, file_id)
GROUP BY ALL
