SELECT
    employee_number,
    first_name,
    last_name,
    count(customer_number) AS number_of_customers,
    coalesce(sum(document_count), 0)::BIGINT AS number_of_orders,
    coalesce(sum(embedded_amount), 0)::DOUBLE AS total_order_amount
FROM employees LEFT JOIN ({{reports/customer_document_sums}}) USING (employee_number)
GROUP BY ALL
ORDER BY employee_number
