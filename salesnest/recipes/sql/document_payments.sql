SELECT document_id, payment.amount, payment.check_number, payment.payment_date
FROM order_docs LEFT JOIN ({{documents/unwound_payments}}) USING (document_id)
