-- uses: spending_lines
SELECT
    (4 - bit_count(grouping(year_text, place, category, type)))::INT AS depth,
    coalesce(year_text, '*') AS year, coalesce(place, '*') AS place,
    coalesce(category, '*') AS category, coalesce(type, '*') AS type,
    count(*) AS lines, count(DISTINCT receipt) AS receipts, count(DISTINCT household_id) AS households,
    sum(cents)::BIGINT AS cents, sum(saved_cents)::BIGINT AS saved_cents
FROM (SELECT *, coalesce(year(day)::VARCHAR, 'unknown') AS year_text, place || file_id AS receipt FROM spending_lines)
GROUP BY ROLLUP (year_text, place, category, type)
HAVING count(*) > 0
