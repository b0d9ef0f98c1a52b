SELECT
    customer_number,
    count(*) FILTER (shipped_date > required_date) AS late,
    count(*) FILTER (shipped_date <= required_date) AS punctual
FROM customer_orders
GROUP BY customer_number
HAVING late > punctual
