SELECT
    o.office_code,
    city,
    country AS office_country,
    count(customer_number) AS number_of_customers,
    coalesce(sum(document_count), 0)::BIGINT AS number_of_orders,
    coalesce(sum(embedded_amount), 0)::DOUBLE AS total_order_amount,
    count(customer_number) FILTER (
        o.office_code IS NULL OR customer_country IS DISTINCT FROM country
    ) AS customers_from_different_country
FROM employees
LEFT JOIN offices o USING (office_code)
LEFT JOIN ({{reports/customer_document_sums}}) USING (employee_number)
GROUP BY o.office_code, city, country
ORDER BY o.office_code NULLS FIRST
