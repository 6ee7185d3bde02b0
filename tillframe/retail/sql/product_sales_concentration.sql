WITH sold AS (
    SELECT prod_id, sum(line_sales) AS sales
    FROM order_lines
    JOIN products USING (prod_id)
    GROUP BY ALL
    HAVING sales > 0
),
running AS (
    SELECT
        *,
        sum(sales) OVER (ORDER BY sales DESC) AS so_far,
        sum(sales) OVER (ORDER BY sales DESC) - sum(sales) OVER (PARTITION BY sales) AS ahead,
        sum(sales) OVER () AS everything
    FROM sold
)
SELECT
    prod_id,
    sales::DOUBLE AS total_sales,
    100 * so_far / everything AS cumulative_pct,
    CASE
        WHEN 100 * ahead < 80 * everything THEN 'A'
        WHEN 100 * ahead < 95 * everything THEN 'B'
        ELSE 'C'
    END AS sales_class
FROM running
