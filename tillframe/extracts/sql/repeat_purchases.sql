SELECT cust_id, prod_id
FROM order_lines
GROUP BY ALL
HAVING bool_or(year(order_date) = 2012) AND bool_or(year(order_date) = 2013)
