WITH ahead AS (
    SELECT state_name, sum(act_profit) - sum(bud_profit) AS profit, sum(act_sales) - sum(bud_sales) AS sales
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
    HAVING profit > 0 AND sales > 0
    ORDER BY profit DESC, state_name NULLS LAST
    LIMIT 5
)
SELECT state_name, profit::DOUBLE AS profit_diff, sales::DOUBLE AS sales_diff
FROM ahead
