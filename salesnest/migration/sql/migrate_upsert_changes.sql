WITH current_orders AS (
    FROM customer_orders ANTI JOIN order_changes USING (order_number)
    UNION ALL
    SELECT * EXCLUDE (last_change_id, changed_at, is_deleted)
    FROM ({{streaming/stream_upsert_changes}})
    WHERE NOT is_deleted
)
SELECT
    o.*,
    coalesce(line_count, 0) AS line_count,
    coalesce(payment_count, 0) AS payment_count,
    coalesce(payment_amount, 0) AS payment_amount
FROM current_orders o
LEFT JOIN ({{migration/line_totals}}) USING (order_number)
LEFT JOIN ({{migration/payment_totals}}) USING (customer_number)
