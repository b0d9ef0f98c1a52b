SELECT * FROM customer_orders WHERE status = 'held'
