WITH ids AS (
    SELECT 'customers' AS table_name, cust_name AS shared_name, sum(line_sales) AS sales
    FROM customers
    LEFT JOIN order_lines USING (cust_id)
    GROUP BY cust_id, cust_name
    UNION ALL
    SELECT 'products', prod_name, sum(line_sales)
    FROM products
    LEFT JOIN order_lines USING (prod_id)
    GROUP BY prod_id, prod_name
)
SELECT
    table_name,
    shared_name,
    count(*) AS id_count,
    sum(sales)::DOUBLE AS total_sales,
    max(sales)::DOUBLE AS largest_id_sales
FROM ids
GROUP BY ALL
HAVING id_count > 1
