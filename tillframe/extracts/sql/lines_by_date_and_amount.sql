SELECT order_date, line_sales::DOUBLE AS line_sales, order_id, cust_id, prod_id
FROM order_lines
ORDER BY order_date NULLS LAST, line_sales DESC NULLS FIRST
