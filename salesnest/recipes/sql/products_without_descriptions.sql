SELECT * EXCLUDE (product_description) FROM products
