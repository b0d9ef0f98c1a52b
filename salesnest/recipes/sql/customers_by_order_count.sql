SELECT order_count, count(*) AS customer_count
FROM (SELECT count(*) AS order_count FROM customer_orders GROUP BY customer_number)
GROUP BY ALL
