WITH unmatched AS (
    SELECT 'order_lines' AS table_name, 'order_id' AS column_name, order_id AS missing_id, order_id, cust_id, prod_id
    FROM order_lines ANTI JOIN order_headers USING (order_id)
    UNION ALL
    SELECT 'order_lines', 'cust_id', cust_id, order_id, cust_id, prod_id
    FROM order_lines ANTI JOIN customers USING (cust_id)
    UNION ALL
    SELECT 'order_lines', 'prod_id', prod_id, order_id, cust_id, prod_id
    FROM order_lines ANTI JOIN products USING (prod_id)
    UNION ALL
    SELECT 'customers', 'region_id', region_id, NULL, cust_id, NULL
    FROM customers ANTI JOIN managers USING (region_id)
)
SELECT *
FROM unmatched
WHERE missing_id IS NOT NULL
