WITH labelled AS (
    SELECT item_name, category AS label
    FROM name_labels
    WHERE item_name IS NOT NULL AND category IS NOT NULL
    GROUP BY item_name, category
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY count(*) DESC, category) = 1
),
names AS (
    SELECT label, coalesce(category, 'Other') AS given, keyword IS NOT NULL AS is_matched
    FROM labelled
    LEFT JOIN (SELECT entry_no, category, unnest(keywords) AS keyword FROM category_map)
        ON contains(lower(item_name), lower(keyword))
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY length(keyword) DESC, entry_no) = 1
)
SELECT
    category,
    count(*) FILTER (label = category) AS labelled,
    count(*) FILTER (given = category) AS assigned,
    count(*) FILTER (label = given) AS agreed,
    count(*) FILTER (label = category AND NOT is_matched) AS unmatched,
    agreed / nullif(assigned, 0) AS precision_share,
    agreed / nullif(labelled, 0) AS recall_share,
    (
        SELECT given FROM names WHERE label = category AND given <> label AND is_matched
        GROUP BY given ORDER BY count(*) DESC, given LIMIT 1
    ) AS mistaken_for
FROM (SELECT label AS category FROM names UNION SELECT given FROM names)
JOIN names ON category IN (label, given)
GROUP BY category
