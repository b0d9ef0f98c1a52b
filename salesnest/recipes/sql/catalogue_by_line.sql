SELECT product_line, product_name, product_code
FROM products
ORDER BY product_line NULLS FIRST, product_name NULLS FIRST, product_code
