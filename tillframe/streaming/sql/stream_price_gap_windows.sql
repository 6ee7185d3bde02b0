WITH windowed AS (
    SELECT
        region_id,
        date_trunc('week', order_date)::DATE - unnest([0, 7, 14, 21]) AS window_start,
        line_sales,
        unit_price * qty * (1 - discount) + ship_cost AS list_price
    FROM order_lines
    JOIN products USING (prod_id)
    JOIN customers USING (cust_id)
    JOIN managers USING (region_id)
    WHERE order_date IS NOT NULL
)
SELECT region_id, window_start, count(*) AS line_count, avg(line_sales) AS avg_actual, avg(list_price) AS avg_list
FROM windowed
GROUP BY ALL
