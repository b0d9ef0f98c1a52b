-- Per customer, the documents and the amount over all payments embedded in them.
SELECT
    customer_number,
    country AS customer_country,
    sales_rep_employee_number AS employee_number,
    count(DISTINCT document_id) AS document_count,
    sum(payment.amount) AS embedded_amount
FROM customers
LEFT JOIN order_docs USING (customer_number)
LEFT JOIN ({{documents/unwound_payments}}) USING (document_id)
GROUP BY ALL
