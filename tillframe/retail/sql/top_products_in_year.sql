WITH names AS (
    SELECT prod_name, sum(line_sales) AS total
    FROM order_lines
    JOIN products USING (prod_id)
    WHERE year(order_date) = 2011
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY total DESC NULLS FIRST) AS rank, prod_name, total::DOUBLE AS total_sales
FROM names
QUALIFY rank <= 5
