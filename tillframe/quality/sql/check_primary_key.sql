SELECT 'order_lines' AS table_name, order_id, cust_id, prod_id, count(*) AS row_count
FROM order_lines
GROUP BY order_id, cust_id, prod_id
HAVING count(*) > 1 OR order_id IS NULL OR cust_id IS NULL OR prod_id IS NULL
UNION ALL
SELECT 'customer_feed', NULL, cust_id, NULL, count(*)
FROM customer_feed
GROUP BY cust_id
HAVING count(*) > 1 OR cust_id IS NULL
