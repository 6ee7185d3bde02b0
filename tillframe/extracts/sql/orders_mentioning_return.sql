SELECT *
FROM order_headers
WHERE contains(status, 'Returned')
