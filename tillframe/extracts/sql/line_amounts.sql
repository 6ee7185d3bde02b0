SELECT
    order_id,
    cust_id,
    prod_id,
    (line_sales - ship_cost)::DOUBLE AS goods_amount,
    ship_cost::DOUBLE AS shipping_amount
FROM order_lines
