SELECT
    order_id,
    cust_id,
    prod_id,
    line_sales::DOUBLE AS line_sales,
    rank() OVER (ORDER BY line_sales DESC NULLS FIRST) AS sales_rank
FROM order_lines
