-- The non-null header dates of each store A file, with their instant in UTC where they are valid.
SELECT
    file_id, position, printed,
    CASE WHEN regexp_full_match(printed, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(try_cast(printed AS TIMESTAMPTZ))) END AS instant
FROM (
    SELECT file_id, generate_subscripts(header, 1) AS position, unnest(header).headerData.date AS printed
    FROM (SELECT DISTINCT ON (file_id) file_id, header FROM receipts_a)
)
WHERE printed IS NOT NULL
