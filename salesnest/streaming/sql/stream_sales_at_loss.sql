SELECT
    order_number,
    product_code,
    quantity_ordered,
    price_each,
    buy_price,
    (buy_price - price_each) * quantity_ordered::DECIMAL(20) AS loss
FROM order_details JOIN products USING (product_code)
WHERE price_each < buy_price
