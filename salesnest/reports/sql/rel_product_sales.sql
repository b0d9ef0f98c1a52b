WITH bought AS ({{reports/customer_lines}})
SELECT
    product_code,
    product_name,
    (SELECT count(DISTINCT order_number) FROM bought
     WHERE product_code = p.product_code) AS nb_order,
    (SELECT sum(quantity_ordered)::BIGINT FROM order_details
     WHERE product_code = p.product_code) AS tt_quantity,
    (SELECT count(DISTINCT customer_number) FROM bought
     WHERE product_code = p.product_code) AS nb_distinct_customers
FROM products p
