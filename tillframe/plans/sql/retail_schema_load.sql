-- The four single-column keys hold in the extracts, so only lines can have a null or repeated key.
WITH checked_managers AS (
    SELECT
        *,
        CASE
            WHEN strlen(region) > 10 THEN 'bad_value'
            WHEN strlen(manager) > 10 THEN 'bad_value'
            WHEN region NOT IN ('', 'East', 'South', 'Central', 'West') THEN 'domain'
            ELSE 'loaded'
        END AS outcome
    FROM managers
),
checked_products AS (
    SELECT
        *,
        CASE
            WHEN strlen(prod_name) > 100 THEN 'bad_value'
            WHEN strlen(category) > 30 THEN 'bad_value'
            WHEN strlen(subcategory) > 30 THEN 'bad_value'
            WHEN strlen(container) > 20 THEN 'bad_value'
            WHEN category NOT IN ('', 'Technology', 'Furniture', 'Office Supplies') THEN 'domain'
            WHEN container
                NOT IN ('', 'Jumbo Box', 'Jumbo Drum', 'Large Box', 'Medium Box', 'Small Box', 'Small Pack', 'Wrap Bag')
                THEN 'domain'
            ELSE 'loaded'
        END AS outcome
    FROM products
),
checked_order_headers AS (
    SELECT
        *,
        CASE
            WHEN strlen(status) > 10 THEN 'bad_value'
            ELSE 'loaded'
        END AS outcome
    FROM order_headers
),
checked_customers AS (
    SELECT
        *,
        CASE
            WHEN strlen(cust_name) > 35 THEN 'bad_value'
            WHEN strlen(state) > 20 THEN 'bad_value'
            WHEN strlen(city) > 20 THEN 'bad_value'
            WHEN strlen(segment) > 15 THEN 'bad_value'
            WHEN length(ltrim(region_id::VARCHAR, '-')) > 1 THEN 'bad_value'
            WHEN length(ltrim(zip::VARCHAR, '-')) > 5 THEN 'bad_value'
            WHEN segment NOT IN ('', 'Consumer', 'Corporate', 'Home Office', 'Small Business') THEN 'domain'
            WHEN region_id IS NULL THEN 'loaded'
            WHEN region_id NOT IN (SELECT region_id FROM checked_managers WHERE outcome = 'loaded') THEN 'orphan'
            ELSE 'loaded'
        END AS outcome
    FROM customers
),
checked_order_lines AS (
    SELECT
        *,
        CASE
            WHEN strlen(priority) > 15 THEN 'bad_value'
            WHEN strlen(ship_mode) > 15 THEN 'bad_value'
            WHEN priority NOT IN ('', 'Critical', 'High', 'Medium', 'Low', 'Not Specified') THEN 'domain'
            WHEN ship_mode NOT IN ('', 'Regular Air', 'Express Air', 'Delivery Truck') THEN 'domain'
            WHEN order_id IS NULL OR cust_id IS NULL OR prod_id IS NULL THEN 'null_key'
            WHEN order_id NOT IN (SELECT order_id FROM checked_order_headers WHERE outcome = 'loaded') THEN 'orphan'
            WHEN cust_id NOT IN (SELECT cust_id FROM checked_customers WHERE outcome = 'loaded') THEN 'orphan'
            WHEN prod_id NOT IN (SELECT prod_id FROM checked_products WHERE outcome = 'loaded') THEN 'orphan'
            ELSE 'loaded'
        END AS outcome
    FROM order_lines
),
outcomes (table_name, outcome) AS (
    SELECT 'managers', outcome FROM checked_managers
    UNION ALL SELECT 'products', outcome FROM checked_products
    UNION ALL SELECT 'order_headers', outcome FROM checked_order_headers
    UNION ALL SELECT 'customers', outcome FROM checked_customers
    UNION ALL SELECT 'order_lines', if(outcome = 'loaded' AND row_number() OVER rivals > 1, 'duplicate_key', outcome)
    FROM checked_order_lines
    WINDOW rivals AS (PARTITION BY order_id, cust_id, prod_id, outcome)
)
SELECT table_name, outcome, count(*) AS row_count
FROM outcomes
GROUP BY ALL
