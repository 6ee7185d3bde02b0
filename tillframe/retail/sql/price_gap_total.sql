SELECT (sum(line_sales) - sum(unit_price * qty * (1 - discount) + ship_cost))::DOUBLE AS total_diff
FROM order_lines
JOIN products USING (prod_id)
