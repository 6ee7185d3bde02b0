SELECT area_id, date_trunc('month', sale_date)::DATE AS sale_month, sum(act_profit)::DOUBLE AS act_profit
FROM coffee_facts
WHERE area_id IN (SELECT area_id FROM coffee_facts GROUP BY ALL HAVING sum(act_profit) < 0)
GROUP BY ALL
