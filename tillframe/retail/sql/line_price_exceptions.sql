WITH lines AS (
    SELECT order_id, cust_id, prod_id, line_sales AS charged, unit_price * qty * (1 - discount) + ship_cost AS listed
    FROM order_lines
    LEFT JOIN products USING (prod_id)
)
SELECT
    order_id,
    cust_id,
    prod_id,
    charged::DOUBLE AS line_sales,
    listed::DOUBLE AS list_price,
    (charged - listed)::DOUBLE AS price_gap,
    CASE
        WHEN listed IS NULL THEN 'no_list_price'
        WHEN charged IS NULL THEN 'no_amount'
        WHEN 10 * (charged - listed) > abs(listed) THEN 'overcharged'
        WHEN 10 * (listed - charged) > abs(listed) THEN 'undercharged'
    END AS reason
FROM lines
WHERE reason IS NOT NULL
