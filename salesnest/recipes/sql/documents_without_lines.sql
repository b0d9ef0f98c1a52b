SELECT document_id, order_number FROM order_docs WHERE len(order_details) = 0
