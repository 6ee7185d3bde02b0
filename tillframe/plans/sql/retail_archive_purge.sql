WITH referring AS (
    SELECT 'order_headers' AS table_name, order_id AS row_id, order_date
    FROM order_lines SEMI JOIN order_headers USING (order_id)
    UNION ALL
    SELECT 'customers', cust_id, order_date FROM order_lines SEMI JOIN customers USING (cust_id)
    UNION ALL
    SELECT 'products', prod_id, order_date FROM order_lines SEMI JOIN products USING (prod_id)
)
SELECT table_name, row_id,
    count(*) FILTER (order_date < DATE '2012-01-01') AS archived_lines,
    count(*) - archived_lines AS blocking_lines,
    blocking_lines = 0 AS deleted
FROM referring
GROUP BY table_name, row_id
HAVING archived_lines > 0
