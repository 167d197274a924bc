-- uses: receipt_dates
WITH zoned AS (
    SELECT
        file_id, instant,
        coalesce(known.name, 'UTC') AS zone,
        timezone(zone, timezone('UTC', instant)) AS clock
    FROM (SELECT DISTINCT file_id, household_id FROM receipts_a)
    LEFT JOIN households USING (household_id)
    LEFT JOIN pg_timezone_names() known ON known.name = time_zone
    LEFT JOIN (
        SELECT file_id, arg_min(instant, position) AS instant
        FROM receipt_dates
        WHERE instant IS NOT NULL
        GROUP BY file_id
    ) USING (file_id)
)
SELECT
    file_id, zone, strftime(clock, '%m/%d/%Y') AS date, strftime(clock, '%H:%M') AS time,
    clock::DATE <> instant::DATE AS other_day
FROM zoned
