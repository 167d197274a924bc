-- uses: purchases
SELECT
    household_id, strftime(day, '%Y-%m') AS month,
    count(*) FILTER (uploaded_at >= '2025-07-01') AS late_lines,
    coalesce(sum(cents) FILTER (uploaded_at < '2025-07-01'), 0)::BIGINT AS old_cents,
    sum(cents)::BIGINT AS new_cents
FROM purchases
WHERE day < '2025-07-01'
GROUP BY ALL
HAVING late_lines > 0
