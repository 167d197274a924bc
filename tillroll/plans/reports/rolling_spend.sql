-- uses: purchases
WITH spent AS (
    SELECT household_id, day, sum(cents) AS spent FROM purchases WHERE day IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT household_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM spent
    GROUP BY household_id
)
SELECT
    household_id, day, coalesce(spent, 0)::BIGINT AS cents,
    (sum(cents) OVER (PARTITION BY household_id ORDER BY day ROWS 29 PRECEDING))::BIGINT AS cents_30d,
    (sum(cents) OVER (PARTITION BY household_id, date_trunc('month', day) ORDER BY day))::BIGINT AS month_to_date_cents
FROM calendar
LEFT JOIN spent USING (household_id, day)
