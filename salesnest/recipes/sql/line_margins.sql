SELECT order_number, product_code, price_each - buy_price AS unit_margin
FROM order_details JOIN products USING (product_code)
