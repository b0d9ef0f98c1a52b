SELECT customer_number, customer_name
FROM customers ANTI JOIN order_docs USING (customer_number)
ORDER BY customer_number
