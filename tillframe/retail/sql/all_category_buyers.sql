WITH buyers AS (
    SELECT count(DISTINCT category) = 3 AS buys_all
    FROM order_lines
    JOIN customers USING (cust_id)
    JOIN products USING (prod_id)
    GROUP BY cust_name
)
SELECT round((100 * count(*) FILTER (buys_all) / nullif(count(*), 0))::DECIMAL(38, 10), 2)::DOUBLE AS all_categories_pct
FROM buyers
