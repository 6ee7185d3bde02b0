SELECT
    cust_id,
    region_id,
    sum(line_sales)::DOUBLE AS total_sales,
    rank() OVER (ORDER BY total_sales DESC NULLS FIRST) AS sales_rank,
    rank() OVER (PARTITION BY region_id ORDER BY total_sales DESC NULLS FIRST) AS region_rank
FROM order_lines
JOIN customers USING (cust_id)
GROUP BY cust_id, region_id
