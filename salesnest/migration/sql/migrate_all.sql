SELECT
    'orders' AS collection,
    count(*) AS document_count,
    coalesce(sum(line_count), 0)::BIGINT AS embedded_lines,
    coalesce(sum(payment_count), 0)::BIGINT AS embedded_payments,
    0::BIGINT AS embedded_offices,
    coalesce(sum(line_value), 0) AS line_value,
    coalesce(sum(payment_amount), 0) AS payment_amount
FROM ({{migration/migrate_from_text_dump}})
UNION ALL SELECT 'products', count(*), 0, 0, 0, 0, 0 FROM products
UNION ALL SELECT 'customers', count(*), 0, 0, 0, 0, 0 FROM customers
UNION ALL SELECT 'employees', count(*), 0, 0, count(office), 0, 0
FROM ({{migration/migrate_employee_office}})
