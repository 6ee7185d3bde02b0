WITH misses AS (
    SELECT area_id, date_trunc('month', sale_date)::DATE AS month, sum(bud_profit) - sum(act_profit) AS gap
    FROM coffee_facts SEMI JOIN coffee_areas USING (area_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
    HAVING gap > 0
),
starts AS (
    SELECT area_id, month AS first_month FROM misses
    EXCEPT
    SELECT area_id, (month + INTERVAL 1 MONTH)::DATE FROM misses
)
SELECT misses.area_id, first_month, max(month) AS last_month, count(*)::INT AS month_count,
    sum(gap)::DOUBLE AS shortfall
FROM misses ASOF JOIN starts ON misses.area_id = starts.area_id AND month >= first_month
GROUP BY ALL
HAVING month_count >= 3
