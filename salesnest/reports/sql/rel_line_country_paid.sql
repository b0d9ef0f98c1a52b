SELECT product_line, country, coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM ({{reports/product_cells}}) LEFT JOIN payments ON customer_number = known_customer
GROUP BY ALL
ORDER BY product_line NULLS FIRST, country NULLS FIRST
