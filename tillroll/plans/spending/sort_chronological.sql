-- uses: purchases
SELECT
    row_number() OVER ledger AS seq_no, place, file_id, line_no, day, time, cents,
    (sum(cents) OVER ledger)::BIGINT AS running_cents
FROM purchases
WINDOW ledger AS (ORDER BY day NULLS FIRST, time NULLS FIRST, place, file_id, line_no)
