WITH orphans (child_table, child_column, orphan_key) AS (
    SELECT 'employees', 'office_code', office_code
    FROM employees ANTI JOIN offices USING (office_code)
    UNION ALL
    SELECT 'order_details', 'product_code', product_code
    FROM order_details ANTI JOIN products USING (product_code)
), parents (key_column, parent_key) AS (
    SELECT 'office_code', office_code FROM offices
    UNION ALL
    SELECT 'product_code', product_code FROM products
)
SELECT
    child_table,
    child_column,
    orphan_key,
    orphan_rows,
    count(*) AS candidates,
    if(count(*) = 1, min(parent_key), NULL) AS intended_key
FROM (SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL)
JOIN parents
    ON key_column = child_column
    AND ltrim(lower(trim(orphan_key)), '0') = ltrim(lower(trim(parent_key)), '0')
GROUP BY child_table, child_column, orphan_key, orphan_rows
