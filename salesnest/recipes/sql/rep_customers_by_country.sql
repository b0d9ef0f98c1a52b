SELECT sales_rep_employee_number, country, count(*) AS customer_count FROM customers GROUP BY ALL
UNION ALL
SELECT DISTINCT sales_rep_employee_number, 'None', 0 FROM customers
