SELECT
    year(sale_date)::INTEGER AS sale_year,
    market,
    prod_type,
    count(*) AS fact_rows,
    count(DISTINCT area_id) AS area_count,
    sum(act_sales)::DOUBLE AS total_sales,
    sum(act_profit)::DOUBLE AS total_profit
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
JOIN coffee_products USING (product_id)
GROUP BY ALL
