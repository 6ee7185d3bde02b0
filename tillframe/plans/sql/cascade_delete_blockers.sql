SELECT region_id, order_id, cust_id, prod_id
FROM order_lines
JOIN customers USING (cust_id)
JOIN managers USING (region_id)
WHERE region = 'West'
