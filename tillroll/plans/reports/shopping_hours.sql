-- uses: purchases
WITH grid AS (
    SELECT if(cell < 168, 'A', 'B') AS place, (cell // 24 % 7 + 1)::INT AS weekday, (cell % 24)::INT AS hour
    FROM range(336) cells(cell)
)
SELECT
    place, weekday, hour, count(DISTINCT file_id) AS receipts, count(DISTINCT household_id) AS households,
    coalesce(sum(cents), 0)::BIGINT AS cents, sum(cents) / count(DISTINCT file_id) AS mean_receipt_cents
FROM grid
LEFT JOIN (SELECT *, isodow(day)::INT AS weekday, left(time, 2)::INT AS hour FROM purchases)
    USING (place, weekday, hour)
GROUP BY ALL
