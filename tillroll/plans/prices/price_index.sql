-- uses: monthly_prices, classify_longest
WITH links AS (
    SELECT
        category, strftime(this.first_day, '%Y-%m') AS month, count(previous.price) AS products,
        coalesce(geomean(this.price / previous.price), 1) AS link
    FROM monthly_prices this
    JOIN classify_longest USING (item_name)
    LEFT JOIN monthly_prices previous
        ON previous.place = this.place AND previous.item_name = this.item_name
        AND previous.first_day + INTERVAL 1 MONTH = this.first_day
        AND least(this.price, previous.price) > 0
        AND greatest(this.price, previous.price) <= 3 * least(this.price, previous.price)
    GROUP BY category, month
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY month) AS index_value FROM links
