WITH totals AS (
    SELECT order_id, sum(line_sales) AS sales FROM order_lines WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, sales::DOUBLE AS total_sales
FROM totals
QUALIFY sales * count(sales) OVER () > sum(sales) OVER ()
