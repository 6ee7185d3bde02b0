WITH totals AS (
    SELECT
        area_id,
        sum(act_profit) FILTER (year(sale_date) = 2012) AS p0,
        sum(act_profit) FILTER (year(sale_date) = 2013) AS p1
    FROM coffee_facts
    GROUP BY ALL
),
weak AS (
    FROM totals
    QUALIFY p0 * count(p0) OVER () < sum(p0) OVER () AND p1 * count(p1) OVER () < sum(p1) OVER ()
)
SELECT area_id, state_name
FROM weak
JOIN coffee_areas USING (area_id)
JOIN coffee_states USING (state_id)
