SELECT
    cust_id,
    (sum(line_sales) FILTER (year(order_date) = 2012))::DOUBLE AS sales_y0,
    (sum(line_sales) FILTER (year(order_date) = 2013))::DOUBLE AS sales_y1
FROM order_lines
WHERE cust_id IS NOT NULL
GROUP BY ALL
HAVING sales_y1 > sales_y0
