-- Every order line with the customer number of its order.
SELECT
    customer_number,
    order_number,
    product_code,
    quantity_ordered::DECIMAL(20) * price_each AS line_value
FROM order_details JOIN customer_orders USING (order_number)
