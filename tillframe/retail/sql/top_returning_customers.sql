SELECT cust_name, count(*) AS returned_lines
FROM order_lines
JOIN order_headers USING (order_id)
JOIN customers USING (cust_id)
WHERE status = 'Returned'
GROUP BY cust_name
QUALIFY rank() OVER (ORDER BY returned_lines DESC) <= 5
