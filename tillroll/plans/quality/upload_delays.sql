-- uses: purchases
WITH receipts AS (
    SELECT place, min(day) AS day, min(uploaded_at)::DATE AS uploaded FROM purchases GROUP BY place, file_id
)
SELECT
    place, strftime(day, '%Y-%m') AS month, count(*) AS receipts,
    list_sort(list(uploaded - day))[(count(*) + 1) // 2]::INT AS median_days,
    list_sort(list(uploaded - day))[(95 * count(*) + 99) // 100]::INT AS p95_days,
    max(uploaded - day)::INT AS max_days,
    count(*) FILTER (date_trunc('month', uploaded) > date_trunc('month', day)) AS after_month_end
FROM receipts
WHERE day IS NOT NULL
GROUP BY place, month
