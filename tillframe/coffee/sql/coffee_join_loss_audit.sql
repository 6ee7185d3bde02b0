SELECT
    year(sale_date)::INTEGER AS sale_year,
    CASE
        WHEN fact.area_id IS NULL THEN 'null_area'
        WHEN area.area_id IS NULL THEN 'unknown_area'
        WHEN state.state_id IS NULL THEN 'no_state'
        WHEN fact.product_id IS NULL THEN 'null_product'
        WHEN product.product_id IS NULL THEN 'unknown_product'
        ELSE 'matched'
    END AS outcome,
    count(*) AS fact_rows,
    sum(act_sales)::DOUBLE AS total_sales,
    sum(act_profit)::DOUBLE AS total_profit
FROM coffee_facts AS fact
LEFT JOIN coffee_areas AS area ON area.area_id = fact.area_id
LEFT JOIN coffee_states AS state ON state.state_id = area.state_id
LEFT JOIN coffee_products AS product ON product.product_id = fact.product_id
GROUP BY ALL
