SELECT d.order_number, customer_number AS buyer, line_value
FROM order_docs d JOIN ({{documents/order_doc_totals}}) USING (document_id)
