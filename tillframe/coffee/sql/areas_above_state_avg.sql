WITH areas AS (
    SELECT area_id, state_name, sum(act_sales) AS sales
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    WHERE year(sale_date) = 2013
    GROUP BY ALL
),
states AS (
    SELECT state_name, sum(sales) AS total, count(sales) AS n FROM areas GROUP BY ALL
),
all_time AS (
    SELECT area_id, state_name, sum(act_sales) AS sales
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
)
SELECT
    area_id,
    state_name,
    round((total / nullif(n, 0))::DECIMAL(38, 10), 2)::DOUBLE AS state_avg,
    sales::DOUBLE AS area_sales
FROM all_time
JOIN states USING (state_name)
WHERE sales * n * 10 > total * 11
ORDER BY state_name
