-- uses: purchases, classify_longest
WITH bought AS (
    SELECT household_id, item_name, count(*) AS lines FROM purchases WHERE item_name IS NOT NULL GROUP BY ALL
), own AS (
    SELECT household_id, item_name, custom_id, category, type
    FROM bought
    JOIN (SELECT *, unnest(keywords) AS keyword FROM custom_categories) USING (household_id)
    WHERE contains(lower(item_name), lower(keyword))
    QUALIFY row_number() OVER (PARTITION BY household_id, item_name ORDER BY length(keyword) DESC, custom_id) = 1
)
SELECT
    household_id, item_name, lines,
    CASE WHEN custom_id IS NOT NULL THEN 'custom' WHEN matches > 0 THEN 'shared' ELSE 'none' END AS source,
    if(custom_id IS NULL, shared.category, coalesce(own.category, 'Other')) AS category,
    if(custom_id IS NULL, shared.type, coalesce(own.type, 'Other')) AS type
FROM bought
JOIN classify_longest shared USING (item_name)
LEFT JOIN own USING (household_id, item_name)
