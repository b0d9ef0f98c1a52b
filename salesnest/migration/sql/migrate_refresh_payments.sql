SELECT
    order_number,
    o.customer_number,
    count(p.customer_number) AS payment_count,
    count(*) FILTER (payment_date >= DATE '2024-01-01') AS added_payments,
    coalesce(sum(amount), 0) AS payment_amount
FROM customer_orders o LEFT JOIN payments p USING (customer_number)
GROUP BY order_number, o.customer_number
