WITH members AS (
    SELECT order_id, prod_id, category, count(*) OVER (PARTITION BY prod_id) AS baskets
    FROM order_lines
    JOIN products USING (prod_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id, prod_id, category
)
SELECT
    a.prod_id AS prod_a,
    b.prod_id AS prod_b,
    count(*) AS basket_count,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift,
    coalesce(a.category <> b.category, false) AS cross_category
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.prod_id < b.prod_id
GROUP BY a.prod_id, b.prod_id, a.baskets, b.baskets, a.category, b.category
HAVING basket_count >= 3
