SELECT
    employee_number,
    first_name,
    last_name,
    coalesce(
        list(struct_pack(customer_number, customer_name, country) ORDER BY customer_number)
            FILTER (customer_number IS NOT NULL),
        []
    ) AS served,
    count(customer_number) AS served_count
FROM employees LEFT JOIN customers ON sales_rep_employee_number = employee_number
GROUP BY employee_number, first_name, last_name
