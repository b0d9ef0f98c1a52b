SELECT
    product_code,
    product_name,
    count(DISTINCT order_number) AS number_of_orders,
    coalesce(sum(quantity_ordered), 0)::BIGINT AS total_quantity_ordered,
    count(DISTINCT customer_number) AS number_of_distinct_customers
FROM ({{documents/unwound_lines}}) JOIN products USING (product_code)
GROUP BY ALL
ORDER BY product_code
