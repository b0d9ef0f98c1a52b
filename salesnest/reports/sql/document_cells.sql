-- Per product line and country, the distinct orders and the payments once per line.
SELECT product_line, country, count(DISTINCT [order_number]) AS orders, sum(document_paid) AS paid
FROM ({{documents/unwound_lines}})
JOIN customers USING (customer_number)
JOIN products USING (product_code)
GROUP BY ALL
