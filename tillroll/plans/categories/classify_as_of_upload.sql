-- uses: purchases, item_names
WITH history AS (
    SELECT *, '-infinity'::TIMESTAMP AS edited_at, 0 AS edit_id, false AS deleted FROM category_map
    UNION BY NAME FROM category_edits
), candidates AS (
    FROM item_names
    JOIN (SELECT *, unnest(keywords) AS keyword FROM history WHERE NOT deleted)
        ON contains(lower(item_name), lower(keyword))
), winners AS (
    SELECT place, file_id, line_no, entry_no, category, type
    FROM purchases
    JOIN candidates USING (item_name)
    WHERE edited_at <= uploaded_at AND NOT EXISTS (
        FROM history later
        WHERE later.entry_no = candidates.entry_no AND later.edited_at <= uploaded_at
            AND (later.edited_at, later.edit_id) > (candidates.edited_at, candidates.edit_id)
    )
    QUALIFY row_number() OVER (PARTITION BY place, file_id, line_no ORDER BY length(keyword) DESC, entry_no) = 1
)
SELECT place, file_id, line_no, entry_no, coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type
FROM purchases
LEFT JOIN winners USING (place, file_id, line_no)
