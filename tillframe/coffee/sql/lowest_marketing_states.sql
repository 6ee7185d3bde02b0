SELECT
    state_name,
    round((100 * sum(act_marketing) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS marketing_pct
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
GROUP BY ALL
ORDER BY marketing_pct NULLS LAST, state_name NULLS LAST
LIMIT 5
