SELECT
    *,
    CASE
        WHEN (order_number IN (SELECT order_number FROM customer_orders)) IS NOT TRUE
            THEN 'no_order'
        WHEN (product_code IN (SELECT product_code FROM products)) IS NOT TRUE THEN 'no_product'
        WHEN quantity_ordered IS NULL THEN 'no_quantity'
        WHEN price_each IS NULL THEN 'no_price'
    END AS reason
FROM order_details
WHERE reason IS NOT NULL
