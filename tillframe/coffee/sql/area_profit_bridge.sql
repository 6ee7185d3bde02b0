WITH pairs AS (
    SELECT
        area_id,
        product_id,
        sum(act_profit) FILTER (year(sale_date) = 2012) AS y0,
        sum(act_profit) FILTER (year(sale_date) = 2013) AS y1
    FROM coffee_facts
    JOIN coffee_areas USING (area_id)
    WHERE year(sale_date) IN (2012, 2013) AND act_profit IS NOT NULL
    GROUP BY ALL
)
SELECT
    area_id,
    coalesce(sum(y0), 0)::DOUBLE AS profit_y0,
    coalesce(sum(y1) FILTER (y0 IS NULL), 0)::DOUBLE AS from_added,
    coalesce(-sum(y0) FILTER (y1 IS NULL), 0)::DOUBLE AS from_dropped,
    coalesce(sum(y1 - y0) FILTER (y1 > y0), 0)::DOUBLE AS from_growing,
    coalesce(sum(y1 - y0) FILTER (y1 < y0), 0)::DOUBLE AS from_shrinking,
    coalesce(sum(y1), 0)::DOUBLE AS profit_y1
FROM pairs
GROUP BY ALL
