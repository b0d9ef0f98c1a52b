SELECT
    document_id,
    order_number,
    customer_number,
    line_position,
    quantity_ordered,
    price_each,
    struct_pack(product_code, product_name, product_line, buy_price) AS product
FROM ({{documents/unwound_lines}}) JOIN products USING (product_code)
