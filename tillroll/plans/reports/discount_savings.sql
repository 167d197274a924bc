-- uses: spending_lines
SELECT
    place, strftime(day, '%Y-%m') AS month, category, count(*) AS lines,
    count(*) FILTER (saved_cents > 0) AS discounted_lines, sum(gross)::BIGINT AS gross_cents,
    sum(saved_cents)::BIGINT AS saved_cents, sum(saved_cents) / sum(gross) AS saved_share,
    avg(saved_cents / gross) FILTER (saved_cents > 0) AS mean_depth
FROM (SELECT *, cents + saved_cents AS gross FROM spending_lines)
WHERE day IS NOT NULL AND gross > 0
GROUP BY ALL
