SELECT product_line, country, count(DISTINCT known_order) AS nb_orders
FROM ({{reports/product_cells}})
GROUP BY ALL
ORDER BY product_line NULLS FIRST, country NULLS FIRST
