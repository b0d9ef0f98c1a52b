SELECT 'products' AS collection, product_code AS document_key FROM products
UNION ALL BY NAME
SELECT 'customers' AS collection, customer_number::VARCHAR AS document_key FROM customers
UNION ALL BY NAME
SELECT 'employees' AS collection, employee_number::VARCHAR AS document_key, o.office_code
FROM employees e LEFT JOIN offices o ON e.office_code = o.office_code
UNION ALL BY NAME
SELECT
    'orders' AS collection,
    order_number::VARCHAR AS document_key,
    status,
    o.line_count,
    payment_count,
    coalesce(line_value, 0) AS line_value,
    payment_amount
FROM ({{migration/migrate_upsert_changes}}) o
LEFT JOIN ({{migration/line_totals}}) USING (order_number)
