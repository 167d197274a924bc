-- The median of each product's daily prices per month.
-- uses: daily_prices
SELECT place, item_name, date_trunc('month', day) AS first_day, median(unit_cents)::DOUBLE AS price
FROM daily_prices
GROUP BY ALL
