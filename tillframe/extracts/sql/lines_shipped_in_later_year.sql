SELECT order_id, cust_id, prod_id, year(order_date)::INTEGER AS order_year, year(ship_date)::INTEGER AS ship_year
FROM order_lines
WHERE ship_year > order_year
