SELECT document_id, payment_amount AS paid FROM ({{documents/order_doc_totals}})
