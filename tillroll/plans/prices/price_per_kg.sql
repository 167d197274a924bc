-- uses: spending_lines
SELECT
    place, category, type, count(*) AS lines, sum(mass_kg) AS total_kg, sum(cents) / 100 / sum(mass_kg) AS mean_pln,
    quantile_cont(price, 0.25) AS p25_pln, quantile_cont(price, 0.5) AS median_pln,
    quantile_cont(price, 0.75) AS p75_pln
FROM (SELECT *, cents / 100 / mass_kg AS price FROM spending_lines WHERE cents > 0 AND mass_kg > 0)
GROUP BY ALL
