-- Every keyword that each item name contains; standing 1 is the best.
-- uses: item_names, listed_keywords
SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY length(keyword) DESC, entry_no, keyword_no) AS standing
FROM item_names
JOIN listed_keywords ON contains(lower(item_name), lower(keyword))
