-- Per order number, what its embedded lines add up to.
SELECT
    order_number,
    count(*) AS line_count,
    sum(quantity_ordered)::BIGINT AS total_quantity,
    sum(quantity_ordered::DECIMAL(20) * price_each) AS line_value
FROM order_details
GROUP BY ALL
