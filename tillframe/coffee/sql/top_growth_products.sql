SELECT
    market,
    prod_name,
    (sum(act_profit) FILTER (year(sale_date) = 2013)
        - sum(act_profit) FILTER (year(sale_date) = 2012))::DOUBLE AS profit_increase,
    rank() OVER (PARTITION BY market ORDER BY profit_increase DESC NULLS FIRST) AS market_rank
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
JOIN coffee_products USING (product_id)
GROUP BY market, prod_name
QUALIFY market_rank <= 3
