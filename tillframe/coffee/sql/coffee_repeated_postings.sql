WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY area_id, product_id, sale_date, act_sales, act_profit, act_marketing, bud_sales, bud_profit
        ) > 1 AS is_extra
    FROM coffee_facts
)
SELECT
    area_id,
    count(*) AS fact_rows,
    count(*) FILTER (is_extra) AS extra_rows,
    coalesce(sum(act_sales) FILTER (is_extra), 0)::DOUBLE AS extra_sales,
    coalesce(sum(act_profit) FILTER (is_extra), 0)::DOUBLE AS extra_profit
FROM numbered
GROUP BY ALL
HAVING extra_rows > 0
