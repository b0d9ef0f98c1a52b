SELECT status, country, count(*) AS order_count
FROM customer_orders JOIN customers USING (customer_number)
GROUP BY ALL
