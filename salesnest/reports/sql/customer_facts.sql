WITH bought AS ({{reports/customer_lines}})
SELECT
    customer_number,
    country,
    sales_rep_employee_number,
    (SELECT count(*) FROM customer_orders WHERE customer_number = c.customer_number) AS order_count,
    (SELECT count(*) FROM customer_orders ANTI JOIN order_details USING (order_number)
     WHERE customer_number = c.customer_number) AS empty_order_count,
    (SELECT count(*) FROM bought WHERE customer_number = c.customer_number) AS line_count,
    (SELECT count(*) FROM payments WHERE customer_number = c.customer_number) AS payment_count,
    (SELECT coalesce(sum(line_value), 0) FROM bought
     WHERE customer_number = c.customer_number) AS purchased,
    (SELECT coalesce(sum(amount), 0) FROM payments
     WHERE customer_number = c.customer_number) AS paid
FROM customers c
