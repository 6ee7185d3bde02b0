WITH areas AS (
    SELECT
        area_id,
        sum(act_profit) FILTER (year(sale_date) = 2012) AS y0,
        sum(act_profit) FILTER (year(sale_date) = 2013) AS y1
    FROM coffee_facts
    WHERE year(sale_date) IN (2012, 2013)
    GROUP BY ALL
)
SELECT
    area_id,
    y0::DOUBLE AS profit_y0,
    y1::DOUBLE AS profit_y1,
    round((100 * (y1 - y0) / nullif(abs(y0), 0))::DECIMAL(38, 10), 2)::DOUBLE AS change_pct
FROM areas
