WITH order_rows AS (
    SELECT customer_number, order_number, quantity_ordered::DECIMAL(20) * price_each AS line_value
    FROM customer_orders LEFT JOIN order_details USING (order_number)
), payment_rows AS (
    SELECT customer_number, country, amount
    FROM customers LEFT JOIN payments USING (customer_number)
)
SELECT
    country,
    count(DISTINCT order_number) AS nb_orders,
    coalesce(sum(line_value), 0)::DOUBLE AS total_order_amount,
    coalesce(sum(amount), 0)::DOUBLE AS total_paid_amount
FROM payment_rows LEFT JOIN order_rows USING (customer_number)
GROUP BY ALL
ORDER BY country NULLS FIRST
