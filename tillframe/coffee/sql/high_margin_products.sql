SELECT
    prod_name,
    sum(act_sales)::DOUBLE AS total_sales,
    round((100 * sum(act_profit) / nullif(sum(act_sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM coffee_facts
JOIN coffee_products USING (product_id)
GROUP BY ALL
HAVING margin_pct > 15
ORDER BY total_sales DESC
