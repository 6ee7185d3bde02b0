SELECT area_id, sum(act_sales)::DOUBLE AS act_sales, sum(act_profit)::DOUBLE AS act_profit
FROM coffee_facts
GROUP BY ALL
HAVING sum(coffee_facts.act_profit) < 0
