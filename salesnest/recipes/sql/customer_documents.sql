SELECT customer_number, customers AS document FROM customers
