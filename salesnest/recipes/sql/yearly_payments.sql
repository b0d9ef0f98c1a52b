SELECT year(payment_date)::INTEGER AS year, count(*) AS payment_count, sum(amount) AS paid
FROM payments
GROUP BY ALL
