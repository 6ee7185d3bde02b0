SELECT
    state_name,
    area_id,
    sum(act_sales)::DOUBLE AS act_sales,
    rank() OVER (PARTITION BY state_name ORDER BY sum(act_sales) DESC NULLS LAST) AS state_rank
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
GROUP BY state_name, area_id
QUALIFY state_rank <= 3
