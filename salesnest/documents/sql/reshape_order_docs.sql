SELECT
    document_id,
    order_number,
    {'ordered': order_date, 'required': required_date, 'shipped': shipped_date} AS dates,
    [
        {
            'product_code': line.product_code,
            'line_value': line.quantity_ordered::DECIMAL(20) * line.price_each
        }
        FOR line IN order_details
    ] AS priced_lines,
    [payment.amount FOR payment IN payments] AS payment_amounts
FROM order_docs
