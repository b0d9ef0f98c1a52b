-- Every element of every document's lines, with its place and the document's payment total.
SELECT * EXCLUDE (line), line.product_code, line.quantity_ordered, line.price_each
FROM (
    SELECT
        document_id,
        order_number,
        customer_number,
        coalesce(list_sum([payment.amount FOR payment IN payments]), 0) AS document_paid,
        (generate_subscripts(order_details, 1) - 1)::INTEGER AS line_position,
        unnest(order_details) AS line
    FROM order_docs
)
