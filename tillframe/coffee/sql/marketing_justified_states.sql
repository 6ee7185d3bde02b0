WITH states AS (
    SELECT
        state_name,
        round((100 * sum(act_marketing) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2) AS marketing,
        round((100 * sum(act_profit) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2) AS margin
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
)
SELECT
    state_name,
    marketing::DOUBLE AS marketing_pct,
    margin::DOUBLE AS profit_pct,
    avg(margin) OVER () AS avg_profit_pct,
    coalesce(margin * count(margin) OVER () > sum(margin) OVER (), false) AS justified
FROM states
ORDER BY marketing DESC NULLS FIRST, state_name NULLS LAST
LIMIT 5
