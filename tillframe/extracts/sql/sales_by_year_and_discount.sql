SELECT
    year(order_date)::INTEGER AS order_year,
    round(discount::DECIMAL(4, 2), 1)::DOUBLE AS discount_band,
    sum(line_sales)::DOUBLE AS line_sales
FROM order_lines
GROUP BY ALL
