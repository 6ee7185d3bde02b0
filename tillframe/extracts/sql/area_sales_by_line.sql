SELECT
    area_id,
    (sum(act_sales) FILTER (prod_line = 'Beans'))::DOUBLE AS beans_sales,
    (sum(act_sales) FILTER (prod_line = 'Leaves'))::DOUBLE AS leaves_sales
FROM coffee_facts
JOIN coffee_products USING (product_id)
GROUP BY ALL
