-- uses: spending_lines
SELECT
    household_id, day, category,
    count(*) AS lines, sum(cents)::BIGINT AS cents, sum(saved_cents)::BIGINT AS saved_cents
FROM spending_lines
WHERE day IS NOT NULL
GROUP BY ALL
