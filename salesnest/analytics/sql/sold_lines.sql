-- The lines whose product, order and customer are all known.
SELECT product_line, country, order_number, customer_number, line_value
FROM ({{reports/customer_lines}})
JOIN products USING (product_code)
JOIN customers USING (customer_number)
