SELECT employee_number, city, country FROM employees LEFT JOIN offices USING (office_code)
