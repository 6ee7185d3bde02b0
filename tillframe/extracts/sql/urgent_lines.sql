SELECT order_id, cust_id, prod_id, priority, ship_mode
FROM order_lines
WHERE priority IN ('Critical', 'High')
