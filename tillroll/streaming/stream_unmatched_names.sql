-- uses: name_matches
SELECT name, count(*) AS households, min(seen_at) AS first_seen, list_sort(list(seen_at))[3] AS queued_at
FROM (
    SELECT trim(lower(item_name), ' ') AS name, household_id, min(uploaded_at) AS seen_at
    FROM receipt_lines_b ANTI JOIN name_matches USING (item_name)
    WHERE name <> ''
    GROUP BY ALL
)
GROUP BY name
HAVING count(*) >= 3
