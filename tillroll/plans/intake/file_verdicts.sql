-- Every upload with its route, the reason for rejecting it, and its document if it is well-formed JSON.
-- uses: route_files
WITH parsed AS (
    -- DuckDB would forgive a trailing comma.
    SELECT landing_files.*, route, CASE
        WHEN route = 'json' AND json_valid(content)
            AND NOT regexp_matches(regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[]}]')
        THEN content END AS document
    FROM landing_files
    JOIN route_files USING (file_id)
), typed AS (
    SELECT *,
        json_type(document) = 'OBJECT'
        AND list_has_all(['ARRAY', 'NULL'], json_type(document, ['$.header', '$.body']))
        AND list_has_all(['OBJECT', 'NULL'], flatten([
            json_type(document, '$.header[*]'), json_type(document, '$.header[*].headerData'),
            json_type(document, '$.header[*].headerText'), json_type(document, '$.body[*]'),
            json_type(document, '$.body[*].sellLine'), json_type(document, '$.body[*].discountLine'),
            json_type(document, '$.body[*].noteLine'), json_type(document, '$.body[*].sumLine')
        ]))
        AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], flatten([
            json_type(document, '$.body[*].sellLine.total'), json_type(document, '$.body[*].discountLine.value'),
            json_type(document, '$.body[*].sumLine.total')
        ]))
        AND list_has_all(['BOOLEAN', 'NULL'], json_type(document, '$.body[*].discountLine.isDiscount')) AS fits
    FROM parsed
)
SELECT * EXCLUDE (fits, document), CASE WHEN fits THEN document END AS document, CASE
    WHEN route NOT IN ('json', 'csv') THEN NULL
    WHEN content IS NULL OR regexp_full_match(content, '\s*') THEN 'empty'
    WHEN route = 'csv' THEN CASE
        WHEN lower(regexp_split_to_array(content, '\r?\n')[1])
            <> 'item_name,quantity,price,discount_value,discount,time,date' THEN 'bad_header'
        WHEN regexp_full_match(content, '[^\n]*\s*') THEN 'no_data'
    END
    WHEN fits IS NOT TRUE THEN 'malformed'
    WHEN (document ->> 'header') IS NULL AND (document ->> 'body') IS NULL THEN 'no_data'
END AS reason, route IN ('json', 'csv') AND reason IS NULL AS accepted
FROM typed
