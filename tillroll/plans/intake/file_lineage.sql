-- uses: file_verdicts, landed_spending_rows, receipt_dates
SELECT
    file_id, household_id, file_name,
    CASE
        WHEN added IS NOT NULL THEN 'loaded'
        WHEN NOT accepted THEN coalesce(reason, route)
        WHEN file_id IN (SELECT file_id FROM receipt_dates) THEN 'no_sales'
        ELSE 'undated'
    END AS outcome,
    coalesce(added, 0) AS spending_rows, coalesce(amount, 0) AS amount_pln
FROM file_verdicts
LEFT JOIN (
    SELECT file_id, count(*) AS added, sum(amount_pln) AS amount FROM landed_spending_rows GROUP BY file_id
) USING (file_id)
