-- uses: purchases, name_matches
SELECT
    place, (row_number() OVER (PARTITION BY place ORDER BY cents DESC, name))::INT AS rank_no,
    name, lines, households, cents
FROM (
    SELECT
        place, trim(lower(item_name), ' ') AS name, count(*) AS lines,
        count(DISTINCT household_id) AS households, sum(cents)::BIGINT AS cents
    FROM purchases ANTI JOIN name_matches USING (item_name)
    WHERE name <> ''
    GROUP BY ALL
)
QUALIFY rank_no <= 100
