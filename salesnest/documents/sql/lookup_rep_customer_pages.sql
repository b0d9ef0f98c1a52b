WITH numbered AS (
    SELECT
        employee_number,
        struct_pack(customer_number, customer_name, country) AS customer,
        row_number() OVER (PARTITION BY employee_number ORDER BY customer_number) AS place
    FROM employees JOIN customers ON sales_rep_employee_number = employee_number
)
SELECT employee_number, (place - 1) // 100 AS page, list(customer ORDER BY place) AS served
FROM numbered
GROUP BY employee_number, page
