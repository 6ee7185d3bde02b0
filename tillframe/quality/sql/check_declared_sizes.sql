WITH sizes (table_name, column_name, row_id, actual_size, size_limit) AS (
    SELECT 'managers', 'region', region_id, strlen(region), 10 FROM managers
    UNION ALL SELECT 'managers', 'manager', region_id, strlen(manager), 10 FROM managers
    UNION ALL SELECT 'products', 'prod_name', prod_id, strlen(prod_name), 100 FROM products
    UNION ALL SELECT 'products', 'category', prod_id, strlen(category), 30 FROM products
    UNION ALL SELECT 'products', 'subcategory', prod_id, strlen(subcategory), 30 FROM products
    UNION ALL SELECT 'products', 'container', prod_id, strlen(container), 20 FROM products
    UNION ALL SELECT 'order_headers', 'status', order_id, strlen(status), 10 FROM order_headers
    UNION ALL SELECT 'customers', 'cust_name', cust_id, strlen(cust_name), 35 FROM customers
    UNION ALL SELECT 'customers', 'state', cust_id, strlen(state), 20 FROM customers
    UNION ALL SELECT 'customers', 'city', cust_id, strlen(city), 20 FROM customers
    UNION ALL SELECT 'customers', 'segment', cust_id, strlen(segment), 15 FROM customers
    UNION ALL SELECT 'customers', 'region_id', cust_id, length(ltrim(region_id::VARCHAR, '-')), 1 FROM customers
    UNION ALL SELECT 'customers', 'zip', cust_id, length(ltrim(zip::VARCHAR, '-')), 5 FROM customers
    UNION ALL SELECT 'order_lines', 'priority', order_id, strlen(priority), 15 FROM order_lines
    UNION ALL SELECT 'order_lines', 'ship_mode', order_id, strlen(ship_mode), 15 FROM order_lines
)
SELECT * REPLACE (actual_size::INTEGER AS actual_size)
FROM sizes
WHERE actual_size > size_limit
