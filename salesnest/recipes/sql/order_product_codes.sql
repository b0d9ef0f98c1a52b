SELECT document_id, [line.product_code FOR line IN order_details] AS product_codes FROM order_docs
