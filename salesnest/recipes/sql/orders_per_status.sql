SELECT status, count(*) AS order_count FROM customer_orders GROUP BY ALL
