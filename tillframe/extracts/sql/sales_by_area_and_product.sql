SELECT area_id, product_id, sum(act_sales)::DOUBLE AS act_sales
FROM coffee_facts
GROUP BY ALL
