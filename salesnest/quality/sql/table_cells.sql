-- Every cell of the seven flat tables, as text.
SELECT 'offices' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM offices)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'employees' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'customer_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_details)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'payments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
