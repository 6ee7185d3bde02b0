WITH areas AS (
    SELECT
        area_id,
        sum(act_profit) FILTER (prod_line = 'Beans') AS beans,
        sum(act_profit) FILTER (prod_line = 'Leaves') AS leaves
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_products USING (product_id)
    WHERE year(sale_date) = 2012
    GROUP BY ALL
)
SELECT area_id, beans::DOUBLE AS beans_profit, leaves::DOUBLE AS leaves_profit
FROM areas
WHERE leaves > 2 * beans
