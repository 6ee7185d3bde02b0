WITH fastest AS (
    SELECT
        market,
        prod_type,
        (sum(act_sales) FILTER (year(sale_date) = 2013)
            - sum(act_sales) FILTER (year(sale_date) = 2012))::DOUBLE AS sales_increase,
        rank() OVER (PARTITION BY market ORDER BY sales_increase DESC NULLS FIRST) AS market_rank
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    JOIN coffee_products USING (product_id)
    GROUP BY market, prod_type
    QUALIFY market_rank <= 2
)
SELECT
    market,
    prod_type,
    prod_name,
    (sum(act_sales) FILTER (year(sale_date) = 2013)
        - sum(act_sales) FILTER (year(sale_date) = 2012))::DOUBLE AS sales_increase
FROM coffee_facts
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
JOIN coffee_products USING (product_id)
SEMI JOIN fastest USING (market, prod_type)
GROUP BY ALL
ORDER BY market, prod_type, sales_increase DESC NULLS FIRST
