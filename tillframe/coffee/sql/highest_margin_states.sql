SELECT
    state_name,
    round((100 * sum(act_profit) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS profit_pct
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
GROUP BY ALL
ORDER BY profit_pct DESC NULLS FIRST, state_name NULLS LAST
LIMIT 5
