-- uses: purchases, name_matches
WITH claims AS (SELECT DISTINCT item_name, entry_no, category FROM name_matches)
SELECT
    one.entry_no AS first_entry_no, other.entry_no AS second_entry_no, count(*) AS lines,
    count(DISTINCT item_name) AS names, sum(cents)::BIGINT AS cents, one.category = other.category AS same_category
FROM purchases
JOIN claims one USING (item_name)
JOIN claims other USING (item_name)
WHERE one.entry_no < other.entry_no
GROUP BY ALL
