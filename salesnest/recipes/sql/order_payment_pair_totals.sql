SELECT customer_number, count(*) AS pair_count, sum(amount) AS pair_amount
FROM customer_orders JOIN payments USING (customer_number)
GROUP BY ALL
