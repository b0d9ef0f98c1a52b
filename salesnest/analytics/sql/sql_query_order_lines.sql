SELECT * FROM order_details JOIN customer_orders USING (order_number)
