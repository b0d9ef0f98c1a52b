WITH cells AS (
    FROM ({{reports/document_cells}}) WHERE product_line IN ('Classic Cars', 'Vintage Cars')
)
SELECT product_line, country, orders AS number_of_orders FROM cells
UNION ALL
SELECT DISTINCT product_line, 'None', 0 FROM cells
ORDER BY product_line NULLS FIRST, country NULLS FIRST, number_of_orders
