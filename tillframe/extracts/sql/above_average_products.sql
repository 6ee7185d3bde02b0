WITH totals AS (
    SELECT prod_id, sum(line_sales) AS sales FROM order_lines WHERE prod_id IS NOT NULL GROUP BY ALL
)
SELECT prod_id, sales::DOUBLE AS total_sales
FROM totals
QUALIFY sales * count(sales) OVER () > sum(sales) OVER ()
