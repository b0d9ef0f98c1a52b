WITH buyers AS (
    SELECT order_number, customer_name, customer_number
    FROM customer_orders JOIN customers USING (customer_number)
)
SELECT product_code, product_name, customer_name, customer_number, price_each, buy_price
FROM order_details JOIN products USING (product_code) LEFT JOIN buyers USING (order_number)
WHERE price_each < buy_price
