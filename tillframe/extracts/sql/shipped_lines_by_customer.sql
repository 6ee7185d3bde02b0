SELECT cust_id, count(*) AS line_count, count(ship_date) AS shipped_lines
FROM order_lines
GROUP BY ALL
