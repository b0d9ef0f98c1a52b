SELECT
    customer_number,
    coalesce(sum(line_value), 0) AS purchased,
    coalesce(sum(amount), 0) AS paid,
    paid - purchased AS balance,
    balance > 0 AS is_overpaid
FROM (FROM ({{reports/customer_lines}}) UNION ALL BY NAME FROM payments)
WHERE customer_number IS NOT NULL
GROUP BY customer_number
