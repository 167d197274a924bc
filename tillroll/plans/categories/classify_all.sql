-- uses: item_names, name_matches
SELECT
    item_name, (standing - 1)::INT AS match_no, entry_no, keyword,
    coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type
FROM item_names
LEFT JOIN name_matches USING (item_name)
