-- uses: file_verdicts
WITH batches AS (
    SELECT
        household_id, time_bucket(INTERVAL 8 HOURS, uploaded_at) AS window_start,
        count(*) FILTER (route = 'json') AS json_files, count(*) FILTER (route = 'csv') AS csv_files,
        count(*) FILTER (reason = 'malformed') AS malformed_files,
        count(*) FILTER (accepted AND route = 'json') AS accepted_json,
        accepted_json > 0 AND malformed_files = 0 AS a_runs, bool_or(accepted AND route = 'csv') AS b_runs
    FROM file_verdicts
    GROUP BY household_id, window_start
)
SELECT
    * EXCLUDE (accepted_json, a_runs, b_runs),
    CASE WHEN a_runs AND b_runs THEN 'both' WHEN a_runs THEN 'A' WHEN b_runs THEN 'B' ELSE 'none' END AS stores,
    if(a_runs, 0, accepted_json) AS held_files
FROM batches
