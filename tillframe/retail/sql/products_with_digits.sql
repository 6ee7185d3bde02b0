SELECT prod_name
FROM products
WHERE regexp_matches(prod_name, '[0-9]')
