-- uses: file_verdicts
SELECT
    failed.file_id, failed.household_id, failed.file_name, failed.reason, fix.file_id AS fixed_by,
    (epoch_us(fix.uploaded_at) - epoch_us(failed.uploaded_at)) // 1000000 AS wait_seconds
FROM file_verdicts failed
LEFT JOIN (FROM file_verdicts WHERE accepted) fix
    ON fix.household_id = failed.household_id AND fix.file_name = failed.file_name
    AND fix.uploaded_at > failed.uploaded_at
WHERE failed.reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY failed.file_id ORDER BY fix.uploaded_at, fix.file_id) = 1
