SELECT
    document_id, order_number, customer_number, order_date, status, len(order_details) AS line_count
FROM order_docs
WHERE status IN ('held', 'disputed') AND len(payments) = 0
