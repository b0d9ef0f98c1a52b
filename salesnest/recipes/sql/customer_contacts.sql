SELECT customer_number, email, territory
FROM customers
LEFT JOIN employees ON employee_number = sales_rep_employee_number
LEFT JOIN offices USING (office_code)
