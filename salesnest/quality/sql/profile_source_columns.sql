SELECT
    table_name,
    column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value)) FILTER (data_type = 'VARCHAR')::INTEGER AS max_length
FROM information_schema.columns
LEFT JOIN ({{quality/table_cells}}) cells USING (table_name, column_name)
WHERE table_name IN (
    'offices', 'employees', 'customers', 'products', 'customer_orders', 'order_details', 'payments'
)
GROUP BY table_name, column_name
