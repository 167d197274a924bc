SELECT entry_no, category, type, keywords, count(DISTINCT edit_id) OVER (PARTITION BY entry_no) AS edits
FROM category_edits
QUALIFY row_number() OVER (PARTITION BY entry_no ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT deleted
UNION ALL
SELECT entry_no, category, type, keywords, 0
FROM category_map
WHERE entry_no NOT IN (SELECT entry_no FROM category_edits)
