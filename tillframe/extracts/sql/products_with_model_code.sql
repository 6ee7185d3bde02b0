SELECT prod_id, prod_name
FROM products
WHERE regexp_matches(prod_name, '[A-Z][0-9]')
