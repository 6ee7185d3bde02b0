SELECT
    area_id,
    product_id,
    sale_date,
    act_sales::DOUBLE AS act_sales,
    act_profit::DOUBLE AS act_profit,
    bud_profit::DOUBLE AS bud_profit
FROM coffee_facts
WHERE act_sales > 0 AND act_profit < 0 AND bud_profit >= 0
