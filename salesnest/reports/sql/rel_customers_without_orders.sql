SELECT customer_number, customer_name
FROM customers ANTI JOIN customer_orders USING (customer_number)
