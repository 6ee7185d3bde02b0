WITH pairs AS (
    SELECT
        area_id,
        prod_name,
        sum(act_profit) FILTER (year(sale_date) = 2012) AS y0,
        sum(act_profit) FILTER (year(sale_date) = 2013) AS y1
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    JOIN coffee_products USING (product_id)
    GROUP BY ALL
)
SELECT
    area_id,
    prod_name,
    y0::DOUBLE AS profit_y0,
    y1::DOUBLE AS profit_y1,
    (y1 - y0)::DOUBLE AS profit_increase,
    rank() OVER (PARTITION BY area_id ORDER BY y1 - y0 DESC NULLS LAST) AS area_rank
FROM pairs
