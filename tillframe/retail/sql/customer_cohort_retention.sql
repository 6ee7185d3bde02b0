WITH lines AS (
    SELECT cust_id, order_date, line_sales,
        date_trunc('month', min(order_date) OVER (PARTITION BY cust_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, order_date) AS month_offset
    FROM order_lines SEMI JOIN customers USING (cust_id)
    WHERE order_date IS NOT NULL
),
calendar AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_date) FROM lines))))
        AS month_offset
    FROM (SELECT cohort_month, count(DISTINCT cust_id) AS cohort_size FROM lines GROUP BY ALL)
)
SELECT cohort_month, calendar.month_offset::INT AS month_offset, cohort_size,
    count(DISTINCT cust_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(line_sales), 0)::DOUBLE AS total_sales,
    coalesce(sum(sum(line_sales)) OVER (PARTITION BY cohort_month ORDER BY calendar.month_offset), 0)::DOUBLE
        AS cumulative_sales
FROM calendar LEFT JOIN lines USING (cohort_month, month_offset)
GROUP BY cohort_month, calendar.month_offset, cohort_size
