SELECT
    file_id, household_id,
    CASE
        WHEN trashed THEN 'trashed'
        WHEN mime_type NOT IN ('text/csv', 'application/json') THEN 'unsupported'
        WHEN file_name LIKE '.%' THEN 'hidden'
        WHEN mime_type = 'text/csv' OR file_name ILIKE '%.csv' THEN 'csv'
        ELSE 'json'
    END AS route,
    coalesce(strlen(content), 0) AS size_bytes
FROM landing_files
