SELECT customer_number, coalesce(-sum(amount) FILTER (amount < 0), 0) AS refunded
FROM payments
GROUP BY customer_number
