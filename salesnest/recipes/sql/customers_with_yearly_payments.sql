WITH yearly AS (
    SELECT customer_number, year(payment_date)::INTEGER AS year, sum(amount) AS paid
    FROM payments
    GROUP BY ALL
), lists AS (
    SELECT customer_number, list(struct_pack(year, paid) ORDER BY year NULLS FIRST) AS found
    FROM yearly
    GROUP BY customer_number
)
SELECT customer_number, customer_name, coalesce(found, []) AS years
FROM customers LEFT JOIN lists USING (customer_number)
