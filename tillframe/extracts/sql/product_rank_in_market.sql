SELECT
    market,
    prod_name,
    sum(act_sales)::DOUBLE AS act_sales,
    rank() OVER (PARTITION BY market ORDER BY sum(act_sales) DESC NULLS FIRST) AS market_rank
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
JOIN coffee_products USING (product_id)
GROUP BY market, prod_name
