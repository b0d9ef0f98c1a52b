SELECT customer_number, c.country, rep.country AS rep_country
FROM customers c
JOIN ({{recipes/employee_locations}}) rep ON employee_number = sales_rep_employee_number
WHERE c.country IS DISTINCT FROM rep.country
