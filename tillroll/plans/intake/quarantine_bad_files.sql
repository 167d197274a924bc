-- uses: file_verdicts
SELECT file_id, household_id, route, reason FROM file_verdicts WHERE reason IS NOT NULL
