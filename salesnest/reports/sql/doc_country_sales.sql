SELECT
    country,
    count(DISTINCT order_number) AS number_of_orders,
    coalesce(sum(line_value), 0)::DOUBLE AS total_order_amount,
    coalesce(sum(amount), 0)::DOUBLE AS total_paid_amount
FROM customers LEFT JOIN ({{reports/customer_combinations}}) USING (customer_number)
GROUP BY ALL
ORDER BY country NULLS FIRST
