-- uses: daily_prices
WITH periods AS (
    SELECT place, item_name, unit_cents, min(day) AS valid_from, count(*) AS seen_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY place, item_name ORDER BY day)
            - row_number() OVER (PARTITION BY place, item_name, unit_cents ORDER BY day) AS island
        FROM daily_prices
    )
    GROUP BY place, item_name, unit_cents, island
)
SELECT
    place, item_name, valid_from, lead(valid_from) OVER history AS valid_to,
    unit_cents, lag(unit_cents) OVER history AS previous_cents, seen_days
FROM periods
WINDOW history AS (PARTITION BY place, item_name ORDER BY valid_from)
