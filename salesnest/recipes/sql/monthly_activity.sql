SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(DISTINCT customer_number) AS customer_count,
    count(DISTINCT order_date) AS trading_days
FROM customer_orders
GROUP BY order_month
