WITH kept AS (
    SELECT
        max(document_id) AS document_id,
        count(*) AS copies,
        count(DISTINCT (
            customer_number, order_date, required_date, shipped_date, status, comments,
            order_details, payments
        )) AS versions
    FROM order_docs
    GROUP BY order_number, CASE WHEN order_number IS NULL THEN document_id END
)
SELECT
    document_id,
    order_number,
    status,
    coalesce(len(order_details), 0) AS line_count,
    coalesce(len(payments), 0) AS payment_count,
    copies,
    versions
FROM order_docs JOIN kept USING (document_id)
