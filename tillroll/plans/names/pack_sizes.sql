-- uses: item_names
SELECT
    item_name,
    try_cast(replace(strict.number, ',', '.') AS DOUBLE) / if(strict.unit IN ('g', 'ml'), 1000, 1) AS strict_kg,
    coalesce(try_cast(lenient.packs AS DOUBLE), 1)
        * (try_cast(replace(lenient.number, ',', '.') AS DOUBLE) / if(lenient.unit IN ('g', 'ml'), 1000, 1))
        AS lenient_kg
FROM (
    SELECT
        item_name,
        regexp_extract(item_name, '(\d+(?:[.,]\d+)?)(g|kg|ml|l)', ['number', 'unit']) AS strict,
        regexp_extract(
            lower(item_name), '(?:(\d+)x)?(\d+(?:[.,]\d+)?) ?(g|kg|ml|l)(?:\PL|$)', ['packs', 'number', 'unit']
        ) AS lenient
    FROM item_names
)
