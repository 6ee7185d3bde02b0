WITH states AS (
    SELECT round((100 * sum(act_profit) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2) AS margin
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY state_name
)
SELECT avg(margin) AS avg_profit_pct
FROM states
