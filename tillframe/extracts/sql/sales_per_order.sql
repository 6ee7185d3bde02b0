WITH totals AS (
    SELECT sum(line_sales) AS sales, (SELECT count(*) FROM order_headers) AS order_count FROM order_lines
)
SELECT
    sales::DOUBLE AS total_sales,
    order_count,
    round((sales / nullif(order_count, 0))::DECIMAL(38, 10), 2)::DOUBLE AS sales_per_order
FROM totals
