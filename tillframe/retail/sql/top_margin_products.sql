WITH names AS (
    SELECT prod_name, sum(line_sales * margin) AS total
    FROM order_lines
    JOIN products USING (prod_id)
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY total DESC NULLS FIRST) AS rank, prod_name, total::DOUBLE AS total_margin
FROM names
QUALIFY rank <= 10
