SELECT
    area_id,
    product_id,
    sale_date,
    round(act_sales)::DOUBLE AS whole_sales,
    round((100 * act_profit / nullif(act_sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM coffee_facts
