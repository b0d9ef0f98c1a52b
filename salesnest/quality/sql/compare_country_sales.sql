SELECT
    country,
    sum(paid * greatest(line_count + empty_order_count, 1)) AS rel_paid,
    sum(paid * (line_count + empty_order_count)) AS doc_paid,
    coalesce(sum(paid) FILTER (order_count = 0), 0) AS paid_difference,
    if(paid_difference = 0, 'same', 'different') AS verdict
FROM ({{reports/customer_facts}})
GROUP BY country
