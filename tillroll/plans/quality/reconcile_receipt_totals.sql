-- uses: receipt_body, audit_discount_lines
WITH sums AS (
    SELECT
        file_id,
        coalesce(sum(line.sellLine.total), 0)::BIGINT AS gross_cents,
        coalesce(sum(value) FILTER (status = 'applied'), 0)::BIGINT AS applied_cents,
        coalesce(sum(value) FILTER (status <> 'applied'), 0)::BIGINT AS ignored_cents,
        arg_max(line.sumLine.total, line_no) FILTER (line.sumLine.total IS NOT NULL) AS printed_cents
    FROM (SELECT DISTINCT file_id FROM receipts_a)
    LEFT JOIN receipt_body USING (file_id)
    LEFT JOIN audit_discount_lines USING (file_id, line_no)
    GROUP BY file_id
)
SELECT *, CASE
    WHEN printed_cents IS NULL THEN 'no_total'
    WHEN printed_cents = gross_cents - applied_cents THEN 'equal'
    WHEN printed_cents = gross_cents - applied_cents - ignored_cents THEN 'ignored_discounts'
    ELSE 'differs'
END AS status
FROM sums
