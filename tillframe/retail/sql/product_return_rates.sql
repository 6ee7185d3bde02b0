WITH lines AS (
    SELECT prod_id, category, order_id, line_sales, status = 'Returned' AS returned
    FROM order_lines
    JOIN order_headers USING (order_id)
    JOIN products USING (prod_id)
),
categories AS (
    SELECT category AS name, count(DISTINCT order_id) FILTER (returned) / count(DISTINCT order_id) AS rate
    FROM lines
    GROUP BY ALL
)
SELECT
    prod_id,
    category,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (returned) AS returned_orders,
    round((returned_orders / order_count)::DECIMAL(38, 10), 4)::DOUBLE AS return_rate,
    round(rate::DECIMAL(38, 10), 4)::DOUBLE AS category_rate,
    coalesce(sum(line_sales) FILTER (returned), 0)::DOUBLE AS returned_sales
FROM lines
JOIN categories ON category IS NOT DISTINCT FROM name
GROUP BY prod_id, category, rate
