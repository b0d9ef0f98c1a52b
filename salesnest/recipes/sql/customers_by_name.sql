SELECT customer_name, customer_number
FROM customers
ORDER BY customer_name NULLS FIRST, customer_number
