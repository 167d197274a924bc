-- uses: purchases
SELECT
    place, item_name, day,
    list_sort(list((cents + saved_cents) // quantity::BIGINT))[(count(*) + 1) // 2] AS unit_cents,
    count(*) AS lines, sum(quantity)::BIGINT AS pieces, count(*) FILTER (saved_cents > 0) AS discounted_lines
FROM purchases
WHERE item_name IS NOT NULL AND day IS NOT NULL AND cents + saved_cents > 0
    AND quantity > 0 AND quantity = floor(quantity)
GROUP BY place, item_name, day
