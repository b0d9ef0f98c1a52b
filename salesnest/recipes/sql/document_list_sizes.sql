SELECT document_id, len(order_details)::INTEGER AS lines, len(payments)::INTEGER AS payments
FROM order_docs
