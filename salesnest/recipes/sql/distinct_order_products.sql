SELECT DISTINCT order_number, product_code FROM order_details
