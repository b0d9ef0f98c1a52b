-- Every combination of a line and a payment within a document, with its customer number.
SELECT
    customer_number,
    d.order_number,
    quantity_ordered::DECIMAL(20) * price_each AS line_value,
    amount
FROM order_docs d JOIN ({{documents/unwind_siblings}}) USING (document_id)
