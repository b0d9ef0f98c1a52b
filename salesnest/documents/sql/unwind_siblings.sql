SELECT
    document_id,
    d.order_number,
    line_position,
    payment_position,
    product_code,
    quantity_ordered,
    price_each,
    payment.amount
FROM order_docs d
LEFT JOIN ({{documents/unwound_lines}}) USING (document_id)
LEFT JOIN ({{documents/unwound_payments}}) USING (document_id)
