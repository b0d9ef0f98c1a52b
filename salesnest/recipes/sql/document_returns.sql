SELECT document_id, [line FOR line IN order_details IF line.quantity_ordered < 0] AS returned_lines
FROM order_docs
