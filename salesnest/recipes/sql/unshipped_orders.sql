SELECT * FROM customer_orders WHERE shipped_date IS NULL
