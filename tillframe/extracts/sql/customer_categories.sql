SELECT DISTINCT cust_id, category
FROM order_lines
JOIN products USING (prod_id)
