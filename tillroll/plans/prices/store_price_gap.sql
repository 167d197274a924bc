-- uses: match_names_across_stores, monthly_prices
SELECT
    name_b, strftime(a.first_day, '%Y-%m') AS month, name_a, a.price AS a_cents, b.price AS b_cents,
    b.price / nullif(a.price, 0) AS ratio,
    CASE WHEN a.price < b.price THEN 'A' WHEN a.price > b.price THEN 'B' ELSE 'same' END AS cheaper
FROM match_names_across_stores
JOIN monthly_prices a ON a.place = 'A' AND a.item_name = name_a
JOIN monthly_prices b ON b.place = 'B' AND b.item_name = name_b AND b.first_day = a.first_day
