-- uses: basket_types
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY type) AS holding FROM basket_types)
SELECT
    one.type AS first_type, other.type AS second_type, count(*) AS baskets,
    one.holding AS first_baskets, other.holding AS second_baskets, count(*) / one.holding AS confidence,
    count(*) * (SELECT count(DISTINCT basket) FROM basket_types) / (one.holding * other.holding) AS lift
FROM counted one
JOIN counted other ON one.basket = other.basket AND one.type < other.type
GROUP BY one.type, other.type, one.holding, other.holding
HAVING count(*) >= 5
