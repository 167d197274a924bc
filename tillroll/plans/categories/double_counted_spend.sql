-- uses: purchases, spending_lines, name_matches
WITH once AS (
    SELECT place, category, count(*) AS terms, sum(cents)::BIGINT AS cents FROM spending_lines GROUP BY ALL
), repeated AS (
    SELECT place, coalesce(category, 'Other') AS category, count(*) AS terms, sum(cents)::BIGINT AS cents
    FROM purchases LEFT JOIN name_matches USING (item_name)
    GROUP BY 1, 2
)
SELECT
    place, category, coalesce(once.terms, 0) AS rows_once, coalesce(repeated.terms, 0) AS rows_all,
    coalesce(once.cents, 0) AS cents_once, coalesce(repeated.cents, 0) AS cents_all,
    cents_all - cents_once AS excess_cents
FROM once
FULL JOIN repeated USING (place, category)
