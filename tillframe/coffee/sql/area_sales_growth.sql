WITH areas AS (
    SELECT
        area_id,
        state_name,
        sum(act_sales) FILTER (year(sale_date) = 2012) AS s0,
        sum(act_sales) FILTER (year(sale_date) = 2013) AS s1
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
)
SELECT
    area_id,
    state_name,
    s0::DOUBLE AS sales_y0,
    s1::DOUBLE AS sales_y1,
    round((100 * (s1 - s0) / nullif(s0, 0))::DECIMAL(38, 10), 2)::DOUBLE AS sales_diff_pct
FROM areas
WHERE s1 - s0 IS NOT NULL
ORDER BY sales_diff_pct DESC NULLS FIRST
