SELECT
    state_name,
    date_trunc('month', sale_date)::DATE AS sale_month,
    count(*) AS fact_rows,
    sum(act_sales)::DOUBLE AS total_sales,
    (sum(act_sales) - sum(bud_sales))::DOUBLE AS sales_diff,
    (sum(act_profit) - sum(bud_profit))::DOUBLE AS profit_diff
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
WHERE sale_date IS NOT NULL
GROUP BY ALL
