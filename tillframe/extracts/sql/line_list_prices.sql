SELECT
    order_id,
    cust_id,
    prod_id,
    (unit_price * qty * (1 - discount) + ship_cost)::DOUBLE AS list_price,
    round((line_sales / nullif(qty, 0))::DECIMAL(38, 10), 2)::DOUBLE AS charged_per_unit
FROM order_lines
JOIN products USING (prod_id)
