-- The lines below the true heading of every CSV file, bound to that heading's names.
-- uses: file_verdicts
WITH lines AS (
    SELECT file_id, accepted, unnest(texts) AS text, generate_subscripts(texts, 1) AS position
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS texts FROM file_verdicts WHERE route = 'csv')
), headings AS (
    SELECT
        file_id, position AS heading_at, if(contains(text, ';'), ';', ',') AS separator,
        string_split(lower(text), separator) AS names
    FROM lines
    WHERE list_sort(names) = ['date', 'discount', 'discount_value', 'item_name', 'price', 'quantity', 'time']
    QUALIFY position = min(position) OVER (PARTITION BY file_id)
), below AS (
    FROM lines JOIN headings USING (file_id)
    WHERE position > heading_at AND regexp_matches(text, '\S')
    QUALIFY accepted OR NOT bool_or(starts_with(text, '```')) OVER (PARTITION BY file_id ORDER BY position)
), split AS (
    SELECT
        file_id, accepted, (row_number() OVER (PARTITION BY file_id ORDER BY position) - 1)::INT AS line_no,
        [
            nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN CASE separator
                WHEN ',' THEN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                ELSE regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
            END
        ] AS fields,
        [fields[list_position(names, name)] FOR name IN ['item_name', 'discount', 'time', 'date']] AS words,
        [fields[list_position(names, name)] FOR name IN ['quantity', 'price', 'discount_value']] AS digits,
        [CASE WHEN isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END FOR cell IN digits] AS numbers
    FROM below
)
SELECT
    accepted, file_id, line_no, words[1] AS item_name, numbers[1] AS quantity, numbers[2] AS price,
    numbers[3] AS discount_value, words[2] AS discount, words[3] AS time, words[4] AS date,
    len(fields) <> 7 OR list_count(numbers) < list_count(digits) AS damaged
FROM split
