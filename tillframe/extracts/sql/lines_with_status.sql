SELECT order_id, cust_id, prod_id, line_sales::DOUBLE AS line_sales, status
FROM order_lines
JOIN order_headers USING (order_id)
