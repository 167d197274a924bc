-- uses: listed_keywords
WITH listed AS (
    SELECT
        entry_no, (generate_subscripts(keywords, 1) - 1)::INT AS keyword_no, unnest(keywords) AS keyword,
        category, type
    FROM category_map
    UNION ALL
    SELECT entry_no, -1, NULL, category, type FROM category_map WHERE coalesce(len(keywords), 0) = 0
)
SELECT *, CASE
    WHEN keyword IS NULL THEN 'no_keyword'
    WHEN keyword = '' THEN 'empty_keyword'
    WHEN EXISTS (
        FROM listed_keywords other
        WHERE lower(other.keyword) = lower(listed.keyword)
            AND (other.entry_no, other.keyword_no) < (listed.entry_no, listed.keyword_no)
    ) THEN 'repeated'
    WHEN EXISTS (
        FROM listed_keywords other
        WHERE contains(lower(other.keyword), lower(listed.keyword)) AND length(other.keyword) > length(listed.keyword)
    ) THEN 'nested'
    WHEN category IS NULL OR type IS NULL THEN 'no_label'
END AS problem
FROM listed
