WITH earliest AS (
    SELECT customer_number, struct_pack(customer_number, payment_date, amount) AS first_payment
    FROM payments
    WHERE payment_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_number ORDER BY payment_date, amount NULLS FIRST
    )
)
SELECT customer_number, customer_name, first_payment
FROM customers LEFT JOIN earliest USING (customer_number)
