FROM ({{recipes/quantity_per_product_code}})
WHERE product_code IS NOT NULL
ORDER BY quantity DESC NULLS LAST, product_code
LIMIT 10
