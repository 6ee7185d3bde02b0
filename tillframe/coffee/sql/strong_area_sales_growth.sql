WITH totals AS (
    SELECT
        area_id,
        sum(act_profit) FILTER (year(sale_date) = 2012) AS p0,
        sum(act_profit) FILTER (year(sale_date) = 2013) AS p1,
        sum(act_sales) FILTER (year(sale_date) = 2012) AS s0,
        sum(act_sales) FILTER (year(sale_date) = 2013) AS s1
    FROM coffee_facts
    GROUP BY ALL
),
strong AS (
    FROM totals
    QUALIFY p0 * count(p0) OVER () > sum(p0) OVER () AND p1 * count(p1) OVER () > sum(p1) OVER ()
)
SELECT
    area_id,
    state_name,
    s0::DOUBLE AS sales_y0,
    s1::DOUBLE AS sales_y1,
    round((100 * (s1 - s0) / nullif(s0, 0))::DECIMAL(38, 10), 2)::DOUBLE AS sales_diff_pct
FROM strong
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
