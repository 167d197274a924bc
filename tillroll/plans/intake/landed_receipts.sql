-- The accepted JSON files as nested receipts.
-- uses: file_verdicts
SELECT
    file_id,
    from_json(document -> 'header', '[{"headerData": {"date": "VARCHAR"}}]') AS header,
    from_json(document -> 'body', '[{
        "sellLine": {"name": "VARCHAR", "quantity": "VARCHAR", "total": "BIGINT"},
        "discountLine": {"value": "BIGINT", "isDiscount": "BOOLEAN"}
    }]') AS body
FROM file_verdicts
WHERE accepted AND route = 'json'
