SELECT order_id, sum(line_sales)::DOUBLE AS total_sales
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST, order_id
LIMIT 20
