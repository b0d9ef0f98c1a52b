WITH quantities AS (
    SELECT
        product_code,
        sum(quantity_ordered)::BIGINT AS rel_quantity,
        sum(coalesce(quantity_ordered, 0)) FILTER (o.order_number IS NOT NULL)::BIGINT
            AS doc_quantity
    FROM products
    LEFT JOIN order_details USING (product_code)
    LEFT JOIN customer_orders o USING (order_number)
    GROUP BY product_code
)
SELECT
    *,
    CASE
        WHEN doc_quantity IS NULL THEN 'only_relational'
        WHEN rel_quantity = doc_quantity THEN 'same'
        ELSE 'different'
    END AS verdict
FROM quantities
