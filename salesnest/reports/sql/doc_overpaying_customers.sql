WITH sums AS (
    SELECT
        customer_number,
        coalesce(sum(amount), 0) AS paid,
        coalesce(sum(line_value), 0) AS purchased
    FROM ({{reports/customer_combinations}})
    GROUP BY ALL
)
SELECT
    customer_number, customer_name, paid::DOUBLE AS total_paid, purchased::DOUBLE AS total_purchased
FROM sums JOIN customers USING (customer_number)
WHERE paid > purchased
ORDER BY customer_number
