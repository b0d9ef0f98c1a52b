WITH foreign_keys (child_table, child_column, parent_table, parent_column) AS (VALUES
    ('employees', 'office_code', 'offices', 'office_code'),
    ('employees', 'reports_to', 'employees', 'employee_number'),
    ('customers', 'sales_rep_employee_number', 'employees', 'employee_number'),
    ('customer_orders', 'customer_number', 'customers', 'customer_number'),
    ('payments', 'customer_number', 'customers', 'customer_number'),
    ('order_details', 'order_number', 'customer_orders', 'order_number'),
    ('order_details', 'product_code', 'products', 'product_code')
), cells AS ({{quality/table_cells}}),
children AS (
    SELECT k AS foreign_key, value
    FROM foreign_keys k JOIN cells ON table_name = child_table AND column_name = child_column
), parents AS (
    SELECT k AS foreign_key, value
    FROM foreign_keys k JOIN cells ON table_name = parent_table AND column_name = parent_column
), orphans AS (FROM children ANTI JOIN parents USING (foreign_key, value)),
childless AS (FROM parents ANTI JOIN children USING (foreign_key, value))
SELECT
    child_table,
    child_column,
    parent_table,
    (SELECT count(*) FROM children WHERE foreign_key = k) AS child_rows,
    (SELECT count(*) FROM children WHERE foreign_key = k AND value IS NULL) AS null_rows,
    (SELECT count(value) FROM orphans WHERE foreign_key = k) AS orphan_rows,
    (SELECT count(DISTINCT value) FROM orphans WHERE foreign_key = k) AS orphan_keys,
    (SELECT count(*) FROM childless WHERE foreign_key = k) AS childless_parents
FROM foreign_keys k
