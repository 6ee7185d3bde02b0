SELECT
    sum(act_sales)::DOUBLE AS act_sales,
    sum(act_profit)::DOUBLE AS act_profit,
    sum(act_marketing)::DOUBLE AS act_marketing,
    sum(bud_sales)::DOUBLE AS bud_sales,
    sum(bud_profit)::DOUBLE AS bud_profit
FROM coffee_facts
