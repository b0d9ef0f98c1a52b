SELECT product_code AS code, product_name AS name, buy_price AS cost FROM products
