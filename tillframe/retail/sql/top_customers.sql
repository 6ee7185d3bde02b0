SELECT cust_name, sum(line_sales)::DOUBLE AS total_sales
FROM order_lines
JOIN customers USING (cust_id)
GROUP BY cust_name
QUALIFY rank() OVER (ORDER BY total_sales DESC NULLS FIRST) <= 10
