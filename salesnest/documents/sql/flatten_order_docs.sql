WITH numbered AS (
    SELECT DISTINCT
        customer_number, payment, row_number() OVER (PARTITION BY document_id, payment) AS copy
    FROM ({{documents/unwound_payments}}) JOIN order_docs USING (document_id)
    WHERE customer_number IS NOT NULL AND payment IS NOT NULL
)
SELECT customer_number, payment.amount, payment.check_number, payment.payment_date
FROM numbered
