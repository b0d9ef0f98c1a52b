WITH lists AS (
    SELECT
        customer_number,
        list(
            struct_pack(amount, check_number, payment_date)
            ORDER BY amount NULLS FIRST, check_number NULLS FIRST, payment_date NULLS FIRST
        ) AS found
    FROM payments
    GROUP BY customer_number
)
SELECT o.*, coalesce(found, []) AS payments
FROM customer_orders o LEFT JOIN lists USING (customer_number)
