SELECT
    o.*,
    coalesce(line_count, 0) AS line_count,
    coalesce(payment_count, 0) AS payment_count,
    coalesce(line_value, 0) AS line_value,
    coalesce(payment_amount, 0) AS payment_amount
FROM customer_orders o
LEFT JOIN ({{migration/line_totals}}) USING (order_number)
LEFT JOIN ({{migration/payment_totals}}) USING (customer_number)
