SELECT payments.*, order_number, order_date, status
FROM payments JOIN customer_orders USING (customer_number)
