SELECT round((count(*) FILTER (status = 'Returned') / nullif(count(*), 0))::DECIMAL(38, 10), 4)::DOUBLE AS frac_returned
FROM order_headers
