WITH lists AS (
    SELECT
        order_number,
        list(
            struct_pack(product_code, quantity_ordered, price_each, order_line_number)
            ORDER BY product_code NULLS FIRST, quantity_ordered NULLS FIRST,
                price_each NULLS FIRST, order_line_number NULLS FIRST
        ) AS found
    FROM order_details
    GROUP BY order_number
)
SELECT o.*, coalesce(found, []) AS order_details
FROM customer_orders o LEFT JOIN lists USING (order_number)
