SELECT
    file_id, first(file_id) OVER copies AS original_id,
    household_id = first(household_id) OVER copies AS same_household, count(*) OVER copies AS group_size
FROM (SELECT DISTINCT * FROM receipts_a WHERE len([line FOR line IN body IF line.sellLine IS NOT NULL]) > 0)
WINDOW copies AS (
    PARTITION BY header, body ORDER BY uploaded_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY file_id <> original_id
