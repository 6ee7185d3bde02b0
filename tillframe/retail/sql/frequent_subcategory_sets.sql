WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, subcategory
    FROM order_lines
    JOIN products USING (prod_id)
    WHERE order_id IS NOT NULL AND subcategory IS NOT NULL
),
everything AS (
    SELECT count(DISTINCT order_id) AS baskets FROM members
),
contained AS (
    SELECT order_id, [subcategory] AS items, count(*) OVER (PARTITION BY subcategory) AS basket_count
    FROM members
    UNION ALL
    SELECT order_id, list_append(items, subcategory), count(*) OVER (PARTITION BY items, subcategory)
    FROM contained
    JOIN members USING (order_id)
    WHERE subcategory > items[-1] AND basket_count >= 5 AND 200 * basket_count >= (FROM everything)
)
SELECT
    array_to_string(items, '|') AS subcategories,
    len(items)::INTEGER AS set_size,
    basket_count,
    basket_count / (FROM everything) AS support
FROM contained
WHERE basket_count >= 5 AND 200 * basket_count >= (FROM everything)
GROUP BY items, basket_count
