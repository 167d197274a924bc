-- uses: daily_prices
SELECT
    place, item_name, count(*) FILTER (promoted) AS promo_weeks, count(*) FILTER (NOT promoted) AS regular_weeks,
    avg(pieces) FILTER (promoted) AS promo_pieces, avg(pieces) FILTER (NOT promoted) AS regular_pieces,
    promo_pieces / regular_pieces AS uplift
FROM (
    SELECT place, item_name, sum(pieces) AS pieces, sum(discounted_lines) > sum(lines) / 2 AS promoted
    FROM daily_prices
    GROUP BY place, item_name, date_trunc('week', day)
)
GROUP BY place, item_name
HAVING promo_weeks > 0 AND regular_weeks > 0
