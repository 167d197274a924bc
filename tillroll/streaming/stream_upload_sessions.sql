-- uses: route_files
WITH marked AS (
    SELECT
        *, lag(uploaded_at) OVER (PARTITION BY household_id ORDER BY uploaded_at) + INTERVAL 30 MINUTE
            < uploaded_at AS starts
    FROM landing_files
    JOIN route_files USING (file_id, household_id)
)
SELECT
    household_id, min(uploaded_at) AS started_at, max(uploaded_at) AS ended_at,
    count(*) AS files, count(*) FILTER (route IN ('csv', 'json')) AS receipt_files
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY household_id ORDER BY uploaded_at) AS session FROM marked)
GROUP BY household_id, session
