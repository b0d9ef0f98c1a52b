SELECT customer_number, coalesce(credit_limit, 0) AS credit FROM customers
