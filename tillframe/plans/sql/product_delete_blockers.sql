SELECT 'products' AS table_name, order_id, cust_id, prod_id
FROM order_lines
WHERE prod_id IN (SELECT prod_id FROM products WHERE margin < 0.2)
UNION ALL
SELECT 'order_headers', order_id, cust_id, prod_id
FROM order_lines
WHERE order_id IN (SELECT order_id FROM order_headers WHERE status = 'Cancelled')
