-- uses: spending_lines, item_names, merge_category_edits
WITH relabelled AS (
    FROM item_names
    JOIN (SELECT *, unnest(keywords) AS keyword FROM merge_category_edits) ON contains(lower(item_name), lower(keyword))
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY length(keyword) DESC, entry_no) = 1
)
SELECT
    place, file_id, line_no, stored.category AS old_category, stored.type AS old_type,
    coalesce(relabelled.category, 'Other') AS new_category, coalesce(relabelled.type, 'Other') AS new_type, cents
FROM spending_lines stored
LEFT JOIN relabelled USING (item_name)
WHERE old_category <> new_category OR old_type <> new_type
