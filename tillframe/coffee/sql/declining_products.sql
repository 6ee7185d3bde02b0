WITH declining AS (
    SELECT
        area_id,
        state_name,
        sum(act_profit) FILTER (year(sale_date) = 2012) AS y0,
        sum(act_profit) FILTER (year(sale_date) = 2013) AS y1
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
    HAVING y0 <> y1 AND y0 <> 0
    ORDER BY y0 - y1 DESC, area_id
    LIMIT 5
)
SELECT
    area_id,
    state_name,
    prod_name,
    (sum(act_profit) FILTER (year(sale_date) = 2012)
        - sum(act_profit) FILTER (year(sale_date) = 2013))::DOUBLE AS profit_decline
FROM coffee_facts
JOIN declining USING (area_id)
JOIN coffee_products USING (product_id)
GROUP BY ALL
HAVING profit_decline > 0
ORDER BY area_id, profit_decline DESC
