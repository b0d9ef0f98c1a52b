SELECT order_number, product_code, quantity_ordered::DECIMAL(20) * price_each AS line_value
FROM order_details
