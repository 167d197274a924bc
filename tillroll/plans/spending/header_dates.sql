-- uses: receipt_dates
SELECT
    file_id, date_no, printed AS printed_date,
    strftime(instant, '%m/%d/%Y') AS date, strftime(instant, '%H:%M') AS time
FROM (SELECT DISTINCT file_id FROM receipts_a)
LEFT JOIN (
    SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY position) - 1)::INT AS date_no FROM receipt_dates
) USING (file_id)
