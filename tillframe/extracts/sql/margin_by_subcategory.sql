SELECT subcategory, sum(line_sales * margin)::DOUBLE AS total_margin
FROM order_lines
JOIN products USING (prod_id)
GROUP BY ALL
