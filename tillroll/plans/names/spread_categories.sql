-- uses: spellings, spelling_links, classify_longest
WITH RECURSIVE known AS (
    SELECT DISTINCT lower(item_name) AS source_name, category, type FROM classify_longest WHERE matches > 0
), nearest(name, hops, source_name) USING KEY (name) AS (
    SELECT source_name, 0, source_name FROM known
    UNION ALL
    SELECT other, min(hops) + 1, min(source_name)
    FROM nearest
    JOIN spelling_links USING (name)
    WHERE other NOT IN (SELECT name FROM recurring.nearest)
    GROUP BY other
)
SELECT name, hops, source_name, coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type
FROM spellings
LEFT JOIN nearest USING (name)
LEFT JOIN known USING (source_name)
WHERE hops IS DISTINCT FROM 0
