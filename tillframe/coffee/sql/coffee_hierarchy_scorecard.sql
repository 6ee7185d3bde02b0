WITH levels AS (
    SELECT
        ['area', 'state', 'market', 'total'][1 + bit_count(grouping(market, state_name, area_id))] AS level,
        market,
        state_name,
        area_id,
        sum(act_sales) AS sales,
        sum(act_profit) AS profit,
        sum(act_marketing) AS marketing,
        sum(bud_profit) AS planned
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_states USING (state_id)
    GROUP BY ROLLUP (market, state_name, area_id)
    HAVING count(*) > 0
),
with_siblings AS (
    SELECT
        *,
        CASE level
            WHEN 'market' THEN sum(sales) OVER (PARTITION BY level)
            WHEN 'state' THEN sum(sales) OVER (PARTITION BY level, market)
            WHEN 'area' THEN sum(sales) OVER (PARTITION BY level, market, state_name)
        END AS parent_sales
    FROM levels
)
SELECT
    level,
    market,
    state_name,
    area_id,
    sales::DOUBLE AS total_sales,
    round((100 * profit / nullif(sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS profit_pct,
    round((100 * marketing / nullif(sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS marketing_pct,
    (profit - planned)::DOUBLE AS profit_diff,
    round((100 * sales / nullif(parent_sales, 0))::DECIMAL(38, 10), 2)::DOUBLE AS parent_share_pct
FROM with_siblings
