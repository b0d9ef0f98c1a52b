WITH served AS (FROM employees JOIN ({{reports/customer_pair_sums}}) USING (employee_number))
SELECT
    office_code,
    city,
    country,
    count(customer_number) AS nb_customers,
    coalesce(sum(order_count), 0)::BIGINT AS nb_order,
    sum(pair_amount)::DOUBLE AS tt_amount,
    count(*) FILTER (customer_country <> country) AS customers_from_different_country
FROM offices LEFT JOIN served USING (office_code)
GROUP BY office_code, city, country
