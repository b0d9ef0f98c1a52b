SELECT document_id, line_value - payment_amount AS balance FROM ({{documents/order_doc_totals}})
