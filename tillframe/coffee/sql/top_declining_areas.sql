WITH declining AS (
    SELECT
        area_id,
        state_name,
        sum(act_profit) FILTER (year(sale_date) = 2012) AS y0,
        sum(act_profit) FILTER (year(sale_date) = 2013) AS y1
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ALL
    HAVING y0 <> y1 AND y0 <> 0
    ORDER BY y0 - y1 DESC, area_id
    LIMIT 5
)
SELECT area_id, state_name, y0::DOUBLE AS profit_y0, y1::DOUBLE AS profit_y1, (y0 - y1)::DOUBLE AS profit_decline
FROM declining
