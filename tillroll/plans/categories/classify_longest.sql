-- uses: item_names, name_matches
SELECT
    item_name, count(keyword) OVER (PARTITION BY item_name) AS matches, entry_no, keyword,
    coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type
FROM item_names
LEFT JOIN name_matches USING (item_name)
QUALIFY coalesce(standing, 1) = 1
