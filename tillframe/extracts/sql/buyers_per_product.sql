SELECT prod_id, count(DISTINCT cust_id) AS buyer_count
FROM order_lines
GROUP BY ALL
