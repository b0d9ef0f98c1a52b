WITH sizes (source_table, source_rows) AS (
    SELECT 'offices', count(*) FROM offices
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'customer_orders', count(*) FROM customer_orders
    UNION ALL SELECT 'order_details', count(*) FROM order_details
    UNION ALL SELECT 'payments', count(*) FROM payments
)
SELECT
    source_table,
    source_rows,
    source_rows - coalesce(sum(lost_rows), 0)::BIGINT AS recovered_rows,
    coalesce(sum(lost_rows), 0)::BIGINT AS missing_rows,
    0::BIGINT AS extra_rows
FROM sizes LEFT JOIN ({{quality/migration_loss_audit}}) USING (source_table)
GROUP BY source_table, source_rows
