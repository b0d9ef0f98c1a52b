SELECT
    document_id,
    [line.quantity_ordered::DECIMAL(20) * line.price_each FOR line IN order_details] AS line_values
FROM order_docs
