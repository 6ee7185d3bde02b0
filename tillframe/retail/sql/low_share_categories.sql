WITH lines AS (
    SELECT cust_name, prod_id, line_sales, sum(line_sales) OVER (PARTITION BY cust_name) AS name_sales
    FROM order_lines
    JOIN customers USING (cust_id)
    WHERE cust_name IS NOT NULL
)
SELECT
    cust_name,
    category,
    sum(line_sales)::DOUBLE AS category_sales,
    round((100 * sum(line_sales) / nullif(any_value(name_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS category_pct
FROM lines
JOIN products USING (prod_id)
GROUP BY ALL
HAVING category_pct < 10
ORDER BY cust_name
