WITH parsed AS (
    SELECT DISTINCT
        *,
        try_cast(regexp_extract(trim(discount, ' '), '^-?[0-9]+([.][0-9]+)?$') AS DECIMAL(3, 2)) AS new_discount,
        try_cast(regexp_extract(trim(order_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS new_order_date,
        try_cast(regexp_extract(trim(ship_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS new_ship_date,
        try_cast(regexp_extract(trim(ship_cost, ' '), '^-?[0-9]+([.][0-9]+)?$') AS DECIMAL(5, 2)) AS new_ship_cost,
        try_cast(regexp_extract(trim(qty, ' '), '^-?[0-9]+([.][0-9]+)?$') AS BIGINT) AS new_qty,
        try_cast(regexp_extract(trim(line_sales, ' '), '^-?[0-9]+([.][0-9]+)?$') AS DECIMAL(8, 2)) AS new_line_sales
    FROM order_line_feed
),
conformed AS (
    SELECT
        *,
        nullif(concat_ws(
            ',',
            if(strlen(priority) > 15, 'priority', NULL),
            if(trim(discount, ' ') <> '' AND new_discount IS NULL, 'discount', NULL),
            if(strlen(ship_mode) > 15, 'ship_mode', NULL),
            if(trim(order_date, ' ') <> '' AND coalesce(year(new_order_date), 0) < 1, 'order_date', NULL),
            if(trim(ship_date, ' ') <> '' AND coalesce(year(new_ship_date), 0) < 1, 'ship_date', NULL),
            if(trim(ship_cost, ' ') <> '' AND new_ship_cost IS NULL, 'ship_cost', NULL),
            if(trim(qty, ' ') <> '' AND new_qty IS NULL, 'qty', NULL),
            if(trim(line_sales, ' ') <> '' AND new_line_sales IS NULL, 'line_sales', NULL)
        ), '') AS bad_columns
    FROM parsed
),
checked AS (
    SELECT
        record_id,
        order_id,
        cust_id,
        prod_id,
        CASE
            WHEN bad_columns IS NOT NULL THEN 'bad_value'
            WHEN priority NOT IN ('', 'Critical', 'High', 'Medium', 'Low', 'Not Specified') THEN 'domain'
            WHEN ship_mode NOT IN ('', 'Regular Air', 'Express Air', 'Delivery Truck') THEN 'domain'
            WHEN order_id IS NULL OR cust_id IS NULL OR prod_id IS NULL THEN 'null_key'
            WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'orphan'
            WHEN cust_id NOT IN (SELECT cust_id FROM customers) THEN 'orphan'
            WHEN prod_id NOT IN (SELECT prod_id FROM products) THEN 'orphan'
            WHEN is_stored THEN 'duplicate_key'
        END AS reason
    FROM conformed
    LEFT JOIN (SELECT DISTINCT order_id, cust_id, prod_id, true AS is_stored FROM order_lines)
        USING (order_id, cust_id, prod_id)
)
SELECT
    * EXCLUDE (reason),
    coalesce(reason, if(record_id = min(record_id) OVER rivals, 'inserted', 'duplicate_key')) AS outcome
FROM checked
WINDOW rivals AS (PARTITION BY order_id, cust_id, prod_id, reason)
