WITH monthly AS (
    SELECT customer_number, date_trunc('month', payment_date)::DATE AS month, sum(amount) AS paid
    FROM payments
    GROUP BY ALL
)
SELECT customer_number, list(struct_pack(month, paid) ORDER BY month NULLS FIRST) AS months
FROM monthly
GROUP BY customer_number
