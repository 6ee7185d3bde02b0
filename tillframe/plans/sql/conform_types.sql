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
)
SELECT
    record_id,
    if(strlen(priority) BETWEEN 1 AND 15, priority, NULL) AS priority,
    new_discount AS discount,
    if(strlen(ship_mode) BETWEEN 1 AND 15, ship_mode, NULL) AS ship_mode,
    new_order_date AS order_date,
    new_ship_date AS ship_date,
    new_ship_cost AS ship_cost,
    new_qty AS qty,
    new_line_sales AS line_sales,
    bad_columns
FROM conformed
