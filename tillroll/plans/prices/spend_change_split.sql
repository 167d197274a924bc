-- uses: spending_lines
WITH products AS (
    SELECT place, item_name, category, year(day) AS year, sum(cents) AS cents, sum(amount_ps) AS pieces
    FROM spending_lines
    WHERE item_name IS NOT NULL AND cents > 0 AND amount_ps > 0
    GROUP BY ALL
)
SELECT
    category,
    coalesce(sum(early.cents), 0)::BIGINT AS cents_2024,
    coalesce(sum(late.cents), 0)::BIGINT AS cents_2025,
    coalesce(sum(late.cents) FILTER (early.cents IS NULL), 0)::BIGINT AS new_cents,
    coalesce(sum(early.cents) FILTER (late.cents IS NULL), 0)::BIGINT AS dropped_cents,
    coalesce(sum((late.pieces - early.pieces) * early.cents / early.pieces), 0) AS volume_cents,
    coalesce(sum(late.cents - late.pieces * early.cents / early.pieces), 0) AS price_cents
FROM (FROM products WHERE year = 2024) early
FULL JOIN (FROM products WHERE year = 2025) late USING (place, item_name, category)
GROUP BY category
