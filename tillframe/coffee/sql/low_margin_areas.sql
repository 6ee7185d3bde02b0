WITH spenders AS (
    SELECT
        state_name,
        round((100 * sum(act_marketing) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS marketing_pct
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
    ORDER BY marketing_pct DESC NULLS FIRST, state_name NULLS LAST
    LIMIT 5
)
SELECT
    state_name,
    area_id,
    round((100 * sum(act_marketing) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS marketing_pct,
    round((100 * sum(act_profit) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS profit_pct
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
SEMI JOIN spenders USING (state_name)
GROUP BY ALL
HAVING profit_pct < 25
ORDER BY state_name, marketing_pct DESC NULLS FIRST
