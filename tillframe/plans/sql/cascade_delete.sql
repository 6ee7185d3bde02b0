SELECT
    region_id,
    count(DISTINCT customers.cust_id) AS customers_reached,
    count(order_lines.cust_id) AS blocking_lines,
    blocking_lines = 0 AS deleted
FROM managers
LEFT JOIN customers USING (region_id)
LEFT JOIN order_lines ON order_lines.cust_id = customers.cust_id
GROUP BY region_id
