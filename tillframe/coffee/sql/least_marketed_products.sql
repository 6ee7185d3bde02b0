WITH best AS (
    SELECT
        state_name,
        round((100 * sum(act_profit) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS profit_pct
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
    ORDER BY profit_pct DESC NULLS FIRST, state_name NULLS LAST
    LIMIT 5
)
SELECT state_name, prod_name, sum(act_marketing)::DOUBLE AS marketing_cost
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
JOIN coffee_products USING (product_id)
SEMI JOIN best USING (state_name)
GROUP BY state_name, prod_name
QUALIFY rank() OVER (PARTITION BY state_name ORDER BY marketing_cost NULLS LAST) <= 3
ORDER BY state_name, marketing_cost NULLS LAST
