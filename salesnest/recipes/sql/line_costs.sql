SELECT product_code, order_number, price_each, buy_price
FROM order_details JOIN products USING (product_code)
