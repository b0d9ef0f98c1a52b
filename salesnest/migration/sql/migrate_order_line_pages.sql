WITH numbered AS (
    SELECT
        order_number,
        struct_pack(product_code, quantity_ordered, price_each, order_line_number) AS line,
        row_number() OVER (
            PARTITION BY order_number
            ORDER BY product_code NULLS FIRST, quantity_ordered NULLS FIRST,
                price_each NULLS FIRST, order_line_number NULLS FIRST
        ) AS place
    FROM order_details SEMI JOIN customer_orders USING (order_number)
)
SELECT order_number, (place - 1) // 100 AS page, list(line ORDER BY place) AS order_details
FROM numbered
GROUP BY order_number, page
