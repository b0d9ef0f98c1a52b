SELECT product_code, product_name FROM products ANTI JOIN order_details USING (product_code)
