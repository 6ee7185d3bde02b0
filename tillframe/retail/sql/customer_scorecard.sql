WITH totals AS (
    SELECT
        cust_id,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (status = 'Returned') AS returned_orders,
        coalesce(sum(line_sales), 0) AS sales,
        coalesce(sum(line_sales) FILTER (status IS DISTINCT FROM 'Returned'), 0) AS net,
        coalesce(sum(line_sales * margin), 0) AS earned,
        coalesce(sum(line_sales) FILTER (category = 'Technology'), 0) AS technology,
        coalesce(sum(line_sales) FILTER (category = 'Furniture'), 0) AS furniture,
        coalesce(sum(line_sales) FILTER (category = 'Office Supplies'), 0) AS supplies
    FROM customers
    LEFT JOIN order_lines USING (cust_id)
    LEFT JOIN order_headers USING (order_id)
    LEFT JOIN products USING (prod_id)
    GROUP BY ALL
)
SELECT
    cust_id,
    order_count,
    returned_orders,
    sales::DOUBLE AS total_sales,
    net::DOUBLE AS net_sales,
    earned::DOUBLE AS total_margin,
    round((100 * technology / nullif(sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS technology_pct,
    round((100 * furniture / nullif(sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS furniture_pct,
    round((100 * supplies / nullif(sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS office_supplies_pct
FROM totals
