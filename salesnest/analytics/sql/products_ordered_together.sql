WITH members AS (
    SELECT order_number, product_code, count(*) OVER (PARTITION BY product_code) AS orders
    FROM order_details SEMI JOIN products USING (product_code)
    WHERE order_number IS NOT NULL
    GROUP BY order_number, product_code
), pairs AS (
    SELECT
        a.product_code AS product_a,
        b.product_code AS product_b,
        count(*) AS shared_orders,
        a.orders AS orders_a,
        b.orders AS orders_b
    FROM members a JOIN members b USING (order_number)
    WHERE a.product_code < b.product_code
    GROUP BY ALL
)
SELECT
    *,
    shared_orders * (SELECT count(DISTINCT order_number) FROM members) / (orders_a * orders_b)
        AS lift
FROM pairs
WHERE shared_orders >= 3
