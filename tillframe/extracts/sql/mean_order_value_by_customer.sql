WITH spent AS (
    SELECT cust_id, order_id, sum(line_sales) AS amount FROM order_lines WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT cust_id, avg(amount) AS avg_order_value
FROM spent
GROUP BY ALL
