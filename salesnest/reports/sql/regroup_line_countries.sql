SELECT
    product_line,
    list_prepend(
        {'country': 'None', 'total_paid_amount': 0::DECIMAL(38, 2)},
        list({'country': country, 'total_paid_amount': paid} ORDER BY country NULLS FIRST)
    ) AS countries,
    sum(paid) AS subtotal
FROM ({{reports/document_cells}})
GROUP BY product_line
