SELECT *
FROM order_headers
WHERE status IS NOT NULL
