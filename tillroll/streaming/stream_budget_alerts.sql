-- uses: purchases
WITH days AS (
    SELECT household_id, strftime(day, '%Y-%m') AS month, day, sum(cents) AS cents
    FROM purchases
    WHERE day IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT
        household_id, month, budget_cents, day AS crossed_on,
        (sum(cents) OVER (PARTITION BY household_id, month ORDER BY day))::BIGINT AS cents_then,
        (sum(cents) OVER (PARTITION BY household_id, month))::BIGINT AS month_cents
    FROM days
    JOIN households USING (household_id)
)
FROM running
WHERE cents_then > budget_cents
QUALIFY row_number() OVER (PARTITION BY household_id, month ORDER BY crossed_on) = 1
