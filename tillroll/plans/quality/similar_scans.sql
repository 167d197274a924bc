-- Every pair of one household's scans with a similarity of 0.7 or more. The job's search may miss a few of them.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY household_id, file_id) AS size
    FROM (
        SELECT DISTINCT household_id, file_id, lower(item_name) AS name, price
        FROM receipt_lines_b
        WHERE item_name IS NOT NULL AND price IS NOT NULL
    )
    QUALIFY size >= 5
)
SELECT
    household_id, one.file_id AS first_file_id, other.file_id AS second_file_id,
    count(*) / (any_value(one.size + other.size) - count(*)) AS similarity
FROM items one
JOIN items other USING (household_id, name, price)
WHERE one.file_id < other.file_id
GROUP BY ALL
HAVING similarity >= 0.7
