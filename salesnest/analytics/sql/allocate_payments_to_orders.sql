WITH dues AS (
    SELECT
        order_number,
        customer_number,
        order_date,
        greatest(line_value, 0) AS amount_due,
        greatest(payment_amount, 0) AS credit,
        sum(greatest(line_value, 0)) OVER (
            PARTITION BY customer_number ORDER BY order_date NULLS LAST, order_number
        ) AS due_so_far
    FROM ({{migration/migrate_from_text_dump}})
)
SELECT
    * EXCLUDE (credit, due_so_far),
    least(credit, due_so_far) - least(credit, due_so_far - amount_due) AS amount_covered,
    amount_due - amount_covered AS amount_open
FROM dues
