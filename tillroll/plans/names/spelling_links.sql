-- The pairs of spellings that are one edit apart, in both directions.
-- uses: spellings
WITH shortened AS (
    SELECT name, position, name[:position - 1] || name[position + 1:] AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS position FROM spellings)
), pairs AS (
    SELECT one.name, other.name AS other FROM shortened one JOIN shortened other USING (position, rest)
    UNION SELECT shortened.name, rest FROM shortened JOIN spellings ON rest = spellings.name
)
FROM (FROM pairs UNION SELECT other, name FROM pairs)
WHERE name <> other
