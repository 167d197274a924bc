-- uses: basket_types
WITH RECURSIVE holding AS (
    SELECT DISTINCT basket, []::VARCHAR[] AS types, count(DISTINCT basket) OVER () AS total FROM basket_types
    UNION ALL
    SELECT basket, list_append(types, type), total
    FROM holding
    JOIN basket_types USING (basket)
    WHERE len(types) = 0 OR type > types[-1]
    QUALIFY count(*) OVER (PARTITION BY types, type) * 100 >= greatest(1000, total)
)
SELECT types, len(types)::INT AS set_size, count(*) AS baskets, count(*) / total AS support
FROM holding
WHERE len(types) > 0
GROUP BY types, total
