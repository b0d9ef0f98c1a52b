SELECT
    order_number,
    coalesce(line_count, 0) AS line_count,
    coalesce(total_quantity, 0) AS total_quantity,
    coalesce(line_value, 0) AS line_value
FROM customer_orders LEFT JOIN ({{migration/line_totals}}) USING (order_number)
