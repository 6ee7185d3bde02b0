SELECT prod_id, avg(discount) AS avg_discount
FROM order_lines
GROUP BY ALL
