SELECT customer_number, credit_limit
FROM customers
ORDER BY credit_limit DESC NULLS LAST, customer_number
