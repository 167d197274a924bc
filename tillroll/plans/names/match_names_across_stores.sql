-- uses: purchases
WITH texts AS (
    SELECT DISTINCT place, item_name, regexp_replace(lower(item_name), '[^\pL0-9]', '', 'g') AS text FROM purchases
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY place, item_name) AS size
    FROM (
        SELECT DISTINCT place, item_name, substr(text, start, 3) AS trigram
        FROM (SELECT *, unnest(range(1, length(text) - 1)) AS start FROM texts)
    )
), pairs AS (
    SELECT
        b.item_name AS name_b, a.item_name AS name_a,
        count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
    FROM trigrams b
    JOIN trigrams a USING (trigram)
    WHERE a.place = 'A' AND b.place = 'B'
    GROUP BY ALL
)
FROM pairs
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY name_b ORDER BY similarity DESC, name_a) = 1
