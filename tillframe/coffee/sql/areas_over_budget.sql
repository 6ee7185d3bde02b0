WITH ahead AS (
    SELECT state_name, sum(act_profit) - sum(bud_profit) AS profit, sum(act_sales) - sum(bud_sales) AS sales
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
    HAVING profit > 0 AND sales > 0
    ORDER BY profit DESC, state_name NULLS LAST
    LIMIT 5
),
areas AS (
    SELECT
        state_name,
        area_id,
        sum(bud_profit) AS planned_profit,
        sum(act_profit) - sum(bud_profit) AS extra_profit,
        sum(bud_sales) AS planned_sales,
        sum(act_sales) - sum(bud_sales) AS extra_sales
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    SEMI JOIN ahead USING (state_name)
    GROUP BY ALL
)
SELECT
    state_name,
    area_id,
    planned_profit::DOUBLE AS bud_profit,
    extra_profit::DOUBLE AS profit_diff,
    planned_sales::DOUBLE AS bud_sales,
    extra_sales::DOUBLE AS sales_diff,
    round((100 * extra_profit / nullif(planned_profit, 0))::DECIMAL(38, 10), 2)::DOUBLE AS profit_diff_pct,
    round((100 * extra_sales / nullif(planned_sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS sales_diff_pct
FROM areas
WHERE sign(100 * extra_profit - 20 * planned_profit) * sign(planned_profit) = 1
    AND sign(100 * extra_sales - 15 * planned_sales) * sign(planned_sales) = 1
ORDER BY state_name
