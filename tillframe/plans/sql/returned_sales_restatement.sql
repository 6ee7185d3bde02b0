WITH changes AS (
    SELECT order_id, status AS new_status, true AS changed
    FROM order_status_feed
    WHERE status IS NULL OR strlen(status) <= 10
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, record_id DESC) = 1
),
lines AS (
    SELECT
        order_date,
        line_sales,
        status IS NOT DISTINCT FROM 'Returned' AS was_returned,
        if(changed, new_status, status) IS NOT DISTINCT FROM 'Returned' AS is_returned
    FROM order_lines
    LEFT JOIN order_headers USING (order_id)
    LEFT JOIN changes USING (order_id)
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    coalesce(sum(line_sales) FILTER (was_returned), 0)::DOUBLE AS returned_before,
    coalesce(sum(line_sales) FILTER (is_returned), 0)::DOUBLE AS returned_after,
    count(*) FILTER (was_returned <> is_returned) AS lines_changed
FROM lines
GROUP BY ALL
