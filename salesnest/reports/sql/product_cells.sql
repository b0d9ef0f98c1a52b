-- Every line of a known product in its cell; an unsold product stands in for one line.
SELECT product_line, country, known_order, known_customer
FROM products
LEFT JOIN (
    SELECT product_code, country, o.order_number AS known_order, c.customer_number AS known_customer
    FROM order_details
    LEFT JOIN customer_orders o USING (order_number)
    LEFT JOIN customers c USING (customer_number)
) USING (product_code)
