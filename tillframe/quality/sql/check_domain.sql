WITH unlisted (table_name, column_name, row_id, bad_value) AS (
    SELECT 'managers', 'region', region_id, region FROM managers
    WHERE region NOT IN ('', 'East', 'South', 'Central', 'West')
    UNION ALL
    SELECT 'products', 'category', prod_id, category FROM products
    WHERE category NOT IN ('', 'Technology', 'Furniture', 'Office Supplies')
    UNION ALL
    SELECT 'products', 'container', prod_id, container FROM products
    WHERE container
        NOT IN ('', 'Jumbo Box', 'Jumbo Drum', 'Large Box', 'Medium Box', 'Small Box', 'Small Pack', 'Wrap Bag')
    UNION ALL
    SELECT 'customers', 'segment', cust_id, segment FROM customers
    WHERE segment NOT IN ('', 'Consumer', 'Corporate', 'Home Office', 'Small Business')
    UNION ALL
    SELECT 'order_lines', 'priority', order_id, priority FROM order_lines
    WHERE priority NOT IN ('', 'Critical', 'High', 'Medium', 'Low', 'Not Specified')
    UNION ALL
    SELECT 'order_lines', 'ship_mode', order_id, ship_mode FROM order_lines
    WHERE ship_mode NOT IN ('', 'Regular Air', 'Express Air', 'Delivery Truck')
)
SELECT *
FROM unlisted
