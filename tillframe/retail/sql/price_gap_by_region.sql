WITH means AS (
    SELECT region, manager, avg(line_sales) AS charged, avg(unit_price * qty * (1 - discount) + ship_cost) AS listed
    FROM order_lines
    JOIN products USING (prod_id)
    JOIN customers USING (cust_id)
    JOIN managers USING (region_id)
    GROUP BY ALL
)
SELECT
    region,
    manager,
    round(charged::DECIMAL(38, 10), 2)::DOUBLE AS avg_actual,
    round(listed::DECIMAL(38, 10), 2)::DOUBLE AS avg_list,
    round((100 * (charged - listed) / nullif(listed, 0))::DECIMAL(38, 10), 2)::DOUBLE AS avg_diff_pct
FROM means
ORDER BY avg_diff_pct NULLS LAST
