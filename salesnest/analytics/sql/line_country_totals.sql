SELECT
    ['cell', 'line', 'country', 'all'][grouping(product_line, country) + 1] AS total_level,
    product_line,
    country,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_number) AS customer_count,
    coalesce(sum(line_value), 0) AS line_value
FROM ({{analytics/sold_lines}})
GROUP BY CUBE (product_line, country)
