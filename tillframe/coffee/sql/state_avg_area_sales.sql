WITH areas AS (
    SELECT area_id, state_name, sum(act_sales) AS sales
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    WHERE year(sale_date) = 2013
    GROUP BY ALL
)
SELECT state_name, avg(sales) AS state_avg
FROM areas
GROUP BY ALL
