SELECT
    prod_id,
    category,
    unit_price::DOUBLE AS unit_price,
    rank() OVER (PARTITION BY category ORDER BY unit_price NULLS LAST) AS price_rank
FROM products
