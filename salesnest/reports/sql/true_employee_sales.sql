SELECT
    employee_number,
    first_name,
    last_name,
    count(customer_number) AS customer_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(purchased), 0) AS purchased,
    coalesce(sum(paid), 0) AS paid
FROM employees
LEFT JOIN ({{reports/customer_facts}}) ON sales_rep_employee_number = employee_number
GROUP BY ALL
