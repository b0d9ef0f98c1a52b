SELECT
    table_name,
    column_name,
    value AS key_value,
    sum(count(*)) OVER (PARTITION BY table_name, column_name)::BIGINT AS non_null_rows,
    count(*) AS approx_rows
FROM ({{quality/table_cells}})
WHERE value IS NOT NULL AND table_name || '.' || column_name IN (
    'order_details.product_code',
    'order_details.order_number',
    'customer_orders.customer_number',
    'payments.customer_number',
    'customers.sales_rep_employee_number'
)
GROUP BY table_name, column_name, value
QUALIFY approx_rows * 100 > non_null_rows
