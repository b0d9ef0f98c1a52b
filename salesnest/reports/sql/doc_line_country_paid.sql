WITH cells AS ({{reports/document_cells}})
SELECT product_line, country, paid::DOUBLE AS total_paid_amount FROM cells
UNION ALL
SELECT DISTINCT product_line, 'None', 0 FROM cells
ORDER BY product_line NULLS FIRST, country NULLS FIRST, total_paid_amount
