SELECT document_id, line_count + payment_count AS elements FROM ({{documents/order_doc_totals}})
