SELECT
    row_number() OVER (
        ORDER BY price_each - buy_price DESC NULLS LAST, product_code,
            order_number NULLS FIRST, quantity_ordered NULLS FIRST
    ) AS sort_position,
    order_number,
    product_code,
    quantity_ordered,
    price_each - buy_price AS unit_margin
FROM order_details JOIN products USING (product_code)
