SELECT document_id, unnest(order_details, recursive := true) FROM order_docs
