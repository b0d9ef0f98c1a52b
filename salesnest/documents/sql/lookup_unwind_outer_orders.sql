SELECT
    c.customer_number,
    country,
    document_id,
    d.order_number,
    line_position,
    product_code,
    quantity_ordered,
    price_each
FROM customers c
LEFT JOIN order_docs d USING (customer_number)
LEFT JOIN ({{documents/unwound_lines}}) USING (document_id)
