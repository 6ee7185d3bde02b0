WITH sizes AS (
    SELECT count(*) AS line_count FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT line_count, count(*) AS order_count
FROM sizes
GROUP BY ALL
