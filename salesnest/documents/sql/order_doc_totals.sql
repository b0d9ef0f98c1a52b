SELECT
    document_id,
    order_number,
    coalesce(len(order_details), 0) AS line_count,
    coalesce(len(payments), 0) AS payment_count,
    coalesce(list_unique([line.product_code FOR line IN order_details]), 0)::BIGINT
        AS product_count,
    coalesce(list_sum([line.quantity_ordered FOR line IN order_details]), 0)::BIGINT
        AS total_quantity,
    coalesce(list_sum([
        line.quantity_ordered::DECIMAL(20) * line.price_each FOR line IN order_details
    ]), 0) AS line_value,
    coalesce(list_sum([payment.amount FOR payment IN payments]), 0) AS payment_amount
FROM order_docs
