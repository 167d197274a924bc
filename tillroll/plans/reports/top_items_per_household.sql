-- uses: purchases
SELECT
    household_id, (row_number() OVER (PARTITION BY household_id ORDER BY cents DESC, name))::INT AS rank_no,
    name, lines, receipts, cents, last_day
FROM (
    SELECT
        household_id, trim(lower(item_name), ' ') AS name, count(*) AS lines,
        count(DISTINCT (place, file_id)) AS receipts, sum(cents)::BIGINT AS cents, max(day) AS last_day
    FROM purchases
    WHERE name <> ''
    GROUP BY ALL
)
QUALIFY rank_no <= 10
