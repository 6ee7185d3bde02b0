SELECT
    region_id,
    year(order_date)::INTEGER AS order_year,
    manager,
    count(DISTINCT cust_id) AS customer_count,
    count(DISTINCT order_id) AS order_count,
    sum(line_sales)::DOUBLE AS total_sales,
    (sum(line_sales) FILTER (status = 'Returned'))::DOUBLE AS returned_sales,
    sum(line_sales * margin)::DOUBLE AS total_margin,
    (sum(line_sales) - sum(unit_price * qty * (1 - discount) + ship_cost))::DOUBLE AS price_gap,
    rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC NULLS FIRST) AS year_rank
FROM order_lines
JOIN order_headers USING (order_id)
JOIN products USING (prod_id)
JOIN customers USING (cust_id)
JOIN managers USING (region_id)
GROUP BY region_id, order_year, manager
