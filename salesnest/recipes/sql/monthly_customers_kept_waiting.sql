SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(DISTINCT customer_number) FILTER (shipped_date > required_date) AS customer_count
FROM customer_orders
GROUP BY order_month
