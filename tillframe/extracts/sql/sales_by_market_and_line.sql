SELECT market, prod_line, sum(act_sales)::DOUBLE AS act_sales, sum(act_profit)::DOUBLE AS act_profit
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
JOIN coffee_products USING (product_id)
GROUP BY ALL
