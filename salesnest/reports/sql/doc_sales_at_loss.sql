SELECT product_code, product_name, customer_name, customer_number, price_each, buy_price
FROM ({{documents/unwound_lines}})
JOIN products USING (product_code)
JOIN customers USING (customer_number)
WHERE buy_price IS NOT NULL AND coalesce(price_each < buy_price, true)
