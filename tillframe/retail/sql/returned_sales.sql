SELECT sum(line_sales)::DOUBLE AS sales_returned
FROM order_lines
JOIN order_headers USING (order_id)
WHERE status = 'Returned'
