WITH latest AS (
    FROM order_status_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, record_id DESC) = 1
)
SELECT order_id, changed_at::DATE AS returned_on, count(*) AS returned_lines, sum(line_sales)::DOUBLE AS returned_sales
FROM latest
JOIN order_lines USING (order_id)
WHERE status = 'Returned'
GROUP BY ALL
