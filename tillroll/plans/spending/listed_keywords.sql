-- Every non-null keyword of the shared dictionary, with its position and labels.
SELECT entry_no, keyword_no, keyword, coalesce(category, 'Other') AS category, coalesce(type, 'Other') AS type
FROM (
    SELECT *, unnest(keywords) AS keyword, (generate_subscripts(keywords, 1) - 1)::INT AS keyword_no FROM category_map
)
WHERE keyword IS NOT NULL
