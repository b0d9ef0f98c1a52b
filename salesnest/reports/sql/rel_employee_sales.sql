SELECT
    employee_number,
    first_name,
    last_name,
    count(customer_number) AS nb_customers,
    coalesce(sum(order_count), 0)::BIGINT AS nb_orders,
    sum(pair_amount)::DOUBLE AS tt_amount
FROM employees LEFT JOIN ({{reports/customer_pair_sums}}) USING (employee_number)
GROUP BY ALL
