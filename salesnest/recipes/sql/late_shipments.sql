SELECT * FROM customer_orders WHERE shipped_date > required_date
