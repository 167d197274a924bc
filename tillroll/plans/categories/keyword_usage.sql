-- uses: purchases, name_matches, listed_keywords
SELECT
    entry_no, keyword_no, keyword, count(item_name) AS matched_lines, count(DISTINCT item_name) AS matched_names,
    count(DISTINCT household_id) AS households, count(*) FILTER (standing = 1) AS won_lines
FROM listed_keywords
LEFT JOIN (FROM name_matches JOIN purchases USING (item_name)) USING (entry_no, keyword_no, keyword)
GROUP BY ALL
