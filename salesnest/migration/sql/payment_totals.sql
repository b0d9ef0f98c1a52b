-- Per customer number, what their embedded payments add up to.
SELECT customer_number, count(*) AS payment_count, sum(amount) AS payment_amount
FROM payments
GROUP BY ALL
