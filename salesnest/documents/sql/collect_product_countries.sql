SELECT
    product_code,
    list_sort(list_distinct(list(country))) AS countries,
    count(DISTINCT country) AS country_count
FROM ({{documents/unwound_lines}})
JOIN products USING (product_code)
LEFT JOIN customers USING (customer_number)
GROUP BY product_code
